"""Tests for benchmark leak detection against a brute-force comparison of every window with every item."""

import random
import re
from unittest.mock import patch

import pytest
import xxhash

from corpus_pipeline import decontaminate
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillworth.llm import decontamination
from tillworth.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    apply_bloom_filter,
    hamming_radius_join,
)
from tillworth.llm.queries import benchmark_leaks
from tillworth.operators import joins
from tillworth.sources.tables import create_local_df

BENCHMARK_ITEMS = [
    (1, generate_text("a", 14)),
    (2, generate_text("b", 60)),
    (3, generate_text("c", 60)),
    (4, "la li " * 9 + "lo"),
    (5, generate_text("a", 14)),
]
INVALID_BENCHMARK_ITEMS = [(6, None), (7, ""), (8, "twice"), (None, None)]


def benchmark(
    spark, items=(*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], *INVALID_BENCHMARK_ITEMS)
):
    return create_local_df(spark, items, "item_id long, text string")


def shingles(words, width):
    return {
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    }


def fingerprint(shingle_set):
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), seed=42), len(shingle))
        for shingle in shingle_set
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum((2 * (h >> bit & 1) - 1) * weight for h, weight in hashes) > 0
    )


def brute_force_matches(text, search):
    words = re.findall(r"\w+", (text or "").lower())
    for item_id, item in BENCHMARK_ITEMS:
        window_size = len(item.split())
        item_shingles = shingles(item.split(), search.shingle_words)
        matches = []
        for start in range(max(len(words) - window_size, 0) + 1):
            window_shingles = shingles(
                words[start : start + window_size], search.shingle_words
            )
            similarity = sum(map(len, window_shingles & item_shingles)) / sum(
                map(len, window_shingles | item_shingles)
            )
            if (
                similarity >= search.threshold
                and (
                    fingerprint(window_shingles) ^ fingerprint(item_shingles)
                ).bit_count()
                <= search.radius
            ):
                matches.append((item_id, similarity, start))
        if matches:
            yield max(matches, key=lambda match: match[1])


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(shingle_words=2, threshold=0.5, radius=17, blocks=6),
    ],
)
def test_find_leaks_matches_brute_force(spark, search):
    rng, rows = random.Random(2), make_edge_case_rows(long_words=10)
    for doc_id in range(60):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 1, 8]) :]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["new"] * rng.randrange(2)
        prefix, suffix = (
            generate_text((doc_id, side), rng.choice([0, 30])) for side in "ba"
        )
        rows.append(
            (
                doc_id,
                f"{prefix} {rng.choice([' ', ',\n']).join(words).upper()}! {suffix}",
            )
        )
    rows += [
        (
            70,
            f"{generate_text('long', 3000)} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[0][1]} and {BENCHMARK_ITEMS[0][1]}",
        )
    ] * 2 + [(70, "clean")]

    result = find_leaks(
        documents(spark, rows, clashing=["matches", "words", "size"]),
        benchmark(spark),
        search,
    )
    expected = [
        (doc_id, list(brute_force_matches(text, search))) for doc_id, text in rows
    ]
    assert 15 < sum(bool(matches) for _, matches in expected) < 62
    assert sorted(
        (repr((row.doc_id, list(map(tuple, row.matches)))) for row in result.collect())
    ) == sorted(map(repr, expected))
    assert_native_plan(result)


@pytest.mark.parametrize(
    ("search", "bits"), [(LeakSearchConfig(radius=14), 14), (LeakSearchConfig(), 19)]
)
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, search, bits):
    rng = random.Random(4)
    indexed = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(11, 16)))
        for _ in range(600)
    ]
    probes = {rng.choice(indexed) ^ mask for mask in flip_masks}
    signed_rows = ([(1, value - 2**63) for value in side] for side in (probes, indexed))
    dfs = (
        create_local_df(spark, rows, "size int, fingerprint long")
        for rows in signed_rows
    )
    expected = [
        (1, probe - 2**63, candidate - 2**63)
        for probe in probes
        for candidate in indexed
        if (probe ^ candidate).bit_count() <= bits
    ]
    assert_rows_equal(hamming_radius_join(*dfs, search), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id < 5000 AS wanted", "xxhash64(id) AS hash")
    pass_counts = dict(
        apply_bloom_filter(df, df.filter("wanted"), slots=1024)
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert pass_counts[True] == 5000
    assert pass_counts[False] < 0.02 * 95_000


def test_joins_only_candidate_texts_and_flags_edge_case_rows_correctly(spark):
    item_text = BENCHMARK_ITEMS[1][1]
    contaminated_rows = [(1, item_text), (1, item_text), (None, item_text)]
    rows = [
        *make_edge_case_rows(long_words=10),
        *((doc_id, generate_text(doc_id, 20)) for doc_id in range(200)),
        *contaminated_rows,
    ]
    with patch.object(
        decontamination, "join_rows", wraps=decontamination.join_rows
    ) as join_spy:
        result = find_leaks(documents(spark, rows), benchmark(spark))
    (join_input,) = (
        call.args[0]
        for call in join_spy.call_args_list
        if "text" in call.args[0].columns
    )
    assert_rows_equal(join_input.select("row.doc_id", "text"), contaminated_rows)
    assert_rows_equal(
        result.select("doc_id", "text", "contaminated"),
        [(*row, row in contaminated_rows) for row in rows],
    )


def test_finds_skewed_item_without_broadcasting_benchmark(spark, monkeypatch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins.attach_by_key, "__defaults__", ("inner", 0))
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {'' if doc_id % 3 else BENCHMARK_ITEMS[0][1]}",
        )
        for doc_id in range(300)
    ]
    result = find_leaks(documents(spark, rows), benchmark(spark)).select(
        "doc_id", "matches.item_id"
    )
    assert sorted(map(tuple, result.collect())) == [
        (doc_id, [] if doc_id % 3 else [1, 5]) for doc_id, _ in rows
    ]


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    long_text = f"{generate_text('long', 1000)} {BENCHMARK_ITEMS[1][1]} " * 200
    rows = [
        (1, BENCHMARK_ITEMS[1][1]),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[0][1]),
        (2, None),
        (3, long_text),
    ]
    docs = documents(spark, rows, clashing=["contaminated"])
    assert_rows_equal(
        drop_leaks(docs, benchmark(spark)),
        docs.filter("text IS NULL OR text = 'clean'"),
    )
    assert_rows_equal(drop_leaks(docs, benchmark(spark, [])), docs)
    assert drop_leaks(docs.limit(0), benchmark(spark)).isEmpty()


def test_query_and_stage_detect_items_with_single_word_edits(spark, output):
    # The benchmark items and their edited variants are synthetic.
    items, variants = [
        (size, generate_text(size, size)) for size in (8, 15, 24, 38, 59)
    ], []
    for item_id, item in items:
        words = item.split()
        variants += [(words[: len(words) // 2], []), (words[::-1], []), ([], [])]
        for position in range(len(words)):
            for replacement in (["changed"], ["added", words[position]], []):
                variants.append(
                    (
                        [*words[:position], *replacement, *words[position + 1 :]],
                        [item_id],
                    )
                )
    rows = [
        (n, " ".join([generate_text((n, 0), 9), *words, generate_text((n, 1), n % 2)]))
        for n, (words, _) in enumerate(variants)
    ]
    documents(spark, rows).write.parquet(f"{output}/documents.parquet")
    benchmark(spark, items).write.parquet(f"{output}/benchmark.parquet")

    item_ids_by_doc = dict(
        benchmark_leaks(spark, output).select("doc_id", "item_ids").collect()
    )
    assert item_ids_by_doc == {n: item_ids for n, (_, item_ids) in enumerate(variants)}
    clean_df = decontaminate(spark, documents(spark, rows), output)
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not item_ids_by_doc[row[0]]],
    )


def test_default_radius_finds_all_matches_just_above_threshold(spark):
    # The edited variants are synthetic.
    words = BENCHMARK_ITEMS[1][1].split()
    rows = [
        (n, " ".join([*words[: n % 60], f"new{n}", *words[n % 60 + 1 :]]))
        for n in range(300)
    ]
    expected = {
        doc_id
        for doc_id, text in rows
        if any(brute_force_matches(text, LeakSearchConfig(radius=64)))
    }
    assert {
        doc_id
        for doc_id, text in rows
        if any(brute_force_matches(text, LeakSearchConfig(radius=14)))
    } < expected
    result = find_leaks(
        documents(spark, rows), benchmark(spark), LeakSearchConfig()
    ).filter("contaminated")
    assert {row.doc_id for row in result.collect()} == expected
