"""Tests for the quality rules against a brute-force reference implementation."""

import random
import re
from collections import Counter, defaultdict

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillworth.llm.line_rules import LineRules, apply_line_rules, clean_documents

RESULT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept removed_lines removed_words".split()


def normalised(line):
    return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def count_dissimilar_texts(texts, rules):
    representatives = []
    for words in (set(split_words(text)) for text in sorted(texts)):
        if all(
            len(words & other) / len(words | other) < rules.copy_similarity
            for other in representatives
        ):
            representatives.append(words)
    return len(representatives)


def brute_force_line_rules(rows, rules):
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for line in filter(None, map(normalised, (text or "").split("\n"))):
            texts_by_host_line[host, line].add(text)
    boilerplate = {
        (host, line)
        for (host, line), texts in texts_by_host_line.items()
        if len(split_words(line)) > rules.chance_words
        or len(texts) > rules.max_host_share * len(texts_by_host[host])
        if len(texts) > rules.max_documents
        and count_dissimilar_texts(texts, rules) > rules.max_documents
    }
    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        remaining_lines = [
            line for line in lines if (host, normalised(line)) not in boilerplate
        ]
        metrics = compute_text_metrics(text or "")
        n_remaining_words = len(split_words("\n".join(remaining_lines)))
        is_kept = not metrics[-1] and n_remaining_words >= max(
            rules.min_words, rules.min_share_left * metrics[0]
        )
        yield doc_id, text and "\n".join(remaining_lines), *metrics, is_kept, len(
            lines
        ) - len(remaining_lines), metrics[0] - n_remaining_words


def test_metrics_removed_lines_and_flags_match_brute_force(spark):
    rng = random.Random(5)
    rules = LineRules(max_host_share=0.1)
    common_lines = [
        "Home | Page 1",
        " home  |\tpage 22\r",
        "",
        " ",
        "a # b",
        generate_text("notice", 70),
        "la " * 9,
        generate_text("x", 9),
    ]
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (900, "ha " * 30_000, "big")
    ]
    for doc_id in range(300):
        lines = rng.choices(common_lines, [5, 5, 2, 1, 1, 4, 2, 2], k=rng.randrange(5))
        lines.insert(
            rng.randint(0, len(lines)), generate_text(doc_id, rng.randrange(60))
        )
        rows.append(
            (
                doc_id,
                "\n".join(lines),
                rng.choices(["big", "small", None], [10, 1, 3])[0],
            )
        )
    rows += [rows[-1]] * 3

    result = apply_line_rules(
        documents(spark, rows, "source string", ["KEPT", "words", "host", "line"]),
        rules=rules,
    )
    assert_rows_equal(
        result.select("doc_id", "text", *RESULT_COLUMNS),
        brute_force_line_rules(rows, rules),
    )
    assert_rows_equal(
        result.select("row", "words", "host", "`a.b`").distinct(), [("other",) * 4]
    )
    assert_native_plan(result)


def test_cleaning_keeps_duplicates_and_drops_mostly_boilerplate_documents(spark):
    footer = generate_text("footer", 60)
    duplicate_text = generate_text("copied", 30)
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n{footer}", "a", 0)
        for doc_id in range(4)
    ]
    rows += [
        (4, f"{generate_text(4, 21)}\n{footer}", "a", 0),
        (5, footer, "b", 0),
        *((6, duplicate_text, "a", 0) for _ in range(9)),
    ]
    docs = documents(spark, rows, "source string, n_chars long", ["kept"])
    cleaned = clean_documents(docs)
    expected = [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(4)),
        (5, footer),
        *[(6, duplicate_text)] * 9,
    ]
    assert cleaned.dtypes == docs.dtypes
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_chars", "kept"),
        [(*row, len(row[1]), "other") for row in expected],
    )
    assert clean_documents(docs.limit(0)).isEmpty()


def test_odd_width_windows_are_compared_in_full(spark):
    rows = [
        (1, "a b c d e x a b c d e", "s"),
        (2, "a b c d e x a b y d e", "s"),
        (3, "ab c d e f a bc d e f", "s"),
    ]
    result = apply_line_rules(
        documents(spark, rows, "source string"), rules=LineRules(window_words=5)
    )
    assert_rows_equal(
        result.select("doc_id", "n_repeat_words"), [(1, 10), (2, 0), (3, 0)]
    )


def test_removes_repeated_passage_on_small_and_large_hosts(spark):
    # The copyright notice and the two-word line are synthetic.
    boilerplate = f"{generate_text('passage', 60)}\nAll rights reserved.\nof course"
    rows = []
    expected = []
    for host, n_docs, removed_words in (("small", 500, 65), ("hot", 4000, 63)):
        rows += [
            (n, generate_text(n, 22) + f"\n{boilerplate}" * (n < 30), host)
            for n in range(n_docs)
        ]
        expected += [(host, removed_words, False, 30), (host, 0, True, n_docs - 30)]
    result = apply_line_rules(documents(spark, rows, "source string"))
    assert_rows_equal(
        result.groupBy("source", "removed_words", "kept").count(), expected
    )


def test_removes_host_footer_but_keeps_near_duplicate_body(spark):
    footer = generate_text("footer", 8)
    body = f"{generate_text('first', 150)}\n{generate_text('second', 150)}"
    texts = [f"{body} {generate_text(n, 2)}" for n in range(40)] + [
        generate_text(n, 30) for n in range(3)
    ]
    rows = [(n, f"{text}\n{footer}", "a") for n, text in enumerate(texts)]
    assert_rows_equal(
        clean_documents(documents(spark, rows, "source string")).select(
            "doc_id", "text"
        ),
        enumerate(texts),
    )
