"""Quality rules: repetition within a document, and lines that a host repeats across its documents.

Built-in expressions only. Lines travel as hashes, and the texts are shuffled at most once, to meet the
numbers of their removed lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillworth.llm.columns import (
    with_columns_evaluated_once,
    indices,
    join_rows,
    let,
    restore_columns,
    restore_columns_with_text,
    row_key,
    stash_columns,
    total,
    sanitized_text,
)
from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
# White space within a line, other than a single plain space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
# Texts are compared by the least hashes of their words, which is exact up to this many distinct words in a pair.
SKETCH_SIZE = 128


@dataclass(frozen=True)
class LineRules:
    """The limits of the rules.

    A document fails by itself with fewer than `min_words` words, or with over `max_repeat_percent` of them in
    windows of `window_words` that it repeats. A line is removed if it is in more than `max_documents` of its
    host's documents, however large the host. Near copies, whose sets of words have a Jaccard similarity of at
    least `copy_similarity`, count as one. A line of at most `chance_words` words repeats by chance, so it must
    also be in more than `max_host_share` of the host's documents. A document is depleted if that leaves it fewer
    than `min_words` words or less than `min_share_left` of those it had.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_documents: int = 3
    max_host_share: float = 0.01
    min_share_left: float = 0.3
    chance_words: int = 2
    copy_similarity: float = 0.8


DEFAULT_RULES = LineRules()


def _window_hashes(words: Column, width: int) -> Column:
    """A hash of each window of `width` words, from those of its two halves, which may overlap."""
    if width == 1:
        return words

    def combine(halves: Column) -> Column:
        windows = greatest(size(halves) - width // 2, lit(0))
        first, second = (
            F.slice(halves, start, windows) for start in (1, 1 + width // 2)
        )
        return zip_with(first, second, lambda left, right: xxhash64(left, right))

    return let(_window_hashes(words, width - width // 2), combine)


def _count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window of `width` words that occurs more than once."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            return window["hash"].isin(
                get(ordered, rank - 1)["hash"], get(ordered, rank + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, rank: F.least(get(starts, rank + 1) - start, lit(width)),
            )
        )

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        repeated = let(let(sort_array(windows), repeated_starts), covered)
        return when(size(array_distinct(hashes)) < size(hashes), repeated).otherwise(0)

    return let(_window_hashes(words, width), count)


def _split_words() -> Column:
    return array_remove(F.split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")


def _add_text_metrics(rows: DataFrame, rules: LineRules) -> DataFrame:
    """Add the figures that each text gives by itself."""
    split = with_columns_evaluated_once(
        rows,
        words=_split_words(),
        worded_lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN)
        ),
    )
    figures = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("worded_lines") - size(array_distinct("worded_lines")),
        "n_repeat_words": _count_repeated_words(col("words"), rules.window_words),
    }
    return with_columns_evaluated_once(
        split, **{name: figure.cast("long") for name, figure in figures.items()}
    )


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Each line's number, words and hash after folding case, numbers and spacing. Blank lines have no words."""
    normalised = regexp_replace(
        regexp_replace(lower("text"), "[0-9]+", "0"), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    line = trim(col("line"))
    spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return rows.select(
        "row", "host", posexplode(F.split(normalised, "\n")).alias("number", "line")
    ).select(
        "row",
        "host",
        "number",
        xxhash64(line).alias("line"),
        when(line != "", spaces + 1).alias("words"),
    )


def _compute_sketches(rows: DataFrame) -> DataFrame:
    """The `sketch` of each text's set of words, by its `content` key."""
    hashes = array_distinct(transform(_split_words(), lambda word: F.hash(word)))
    return rows.select(
        "row.content", F.slice(sort_array(hashes), 1, SKETCH_SIZE).alias("sketch")
    )


def _estimate_jaccard(left: str, right: str) -> Column:
    either = F.slice(sort_array(array_union(left, right)), 1, SKETCH_SIZE)
    return let(
        either,
        lambda least: size(array_intersect(least, array_intersect(left, right)))
        / size(least),
    )


def _find_repeated_lines(lines: DataFrame, rules: LineRules) -> DataFrame:
    """The `host` and `line` pairs above the limits while near copies still count singly.

    Both counts are spread by document before they are summed.
    """
    documents = count_distinct("row.content")
    hosts = (
        lines.filter("number = 0")
        .groupBy("host")
        .agg(documents.alias("host_documents"))
    )
    counts = (
        lines.filter("words > 0")
        .groupBy("host", "line", "words")
        .agg(documents.alias("documents"))
    )
    frequent = attach_by_key(
        counts.filter(col("documents") > rules.max_documents), hosts, ["host"]
    )
    widespread = col("documents") > rules.max_host_share * col("host_documents")
    return frequent.filter((col("words") > rules.chance_words) | widespread).select(
        "host", "line"
    )


def _find_boilerplate_lines(
    rows: DataFrame, lines: DataFrame, rules: LineRules
) -> DataFrame:
    """The repeated `host` and `line` pairs that more than `max_documents` unlike documents hold.

    Each pass takes from every line one of its documents and the near copies of that one. The lines that still
    have a document after `max_documents` passes are boilerplate.
    """
    keys = ["host", "line"]
    holders = (
        attach_by_key(lines, _find_repeated_lines(lines, rules), keys)
        .select(*keys, "row.content")
        .distinct()
    )
    sketches = attach_by_key(
        _compute_sketches(rows), holders.select("content").distinct(), ["content"]
    ).distinct()
    holders = materialize(holders.join(sketches.hint("shuffle_hash"), "content"))
    for _ in range(rules.max_documents):
        firsts = holders.groupBy(keys).agg(min_by("sketch", "content").alias("first"))
        compared = attach_by_key(holders, firsts, keys)
        holders = materialize(
            compared.filter(
                _estimate_jaccard("sketch", "first") < rules.copy_similarity
            ).drop("first")
        )
    return holders.select(keys).distinct()


def apply_line_rules(
    docs: DataFrame, host: str = "source", rules: LineRules = DEFAULT_RULES
) -> DataFrame:
    """Every row with its host's boilerplate lines removed from `text`, its figures and the verdict `kept`.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed` describe the
    original text; `removed_lines` and `removed_words` what went. Input columns of these names are replaced.

    Exact and near copies do not make each other boilerplate, and exact copies share a verdict.
    Rows without a host form one host. A null or empty text has no words, stays as it is and is not kept.
    A count that equals a limit passes, long texts are judged whole, and no rows give no rows.
    """
    rows = stash_columns(
        docs,
        row=row_key(col(host)),
        host=col(host),
        text=sanitized_text(),
        null_text=isnull("text"),
    )
    lines = materialize(_hash_lines(rows))
    removals = (
        attach_by_key(
            lines, _find_boilerplate_lines(rows, lines, rules), ["host", "line"]
        )
        .groupBy("row")
        .agg(collect_set(struct("number", "words")).alias("removed"))
        .select(
            "row",
            col("removed.number").alias("removed"),
            total(col("removed.words")).alias("removed_words"),
        )
    )
    judged = join_rows(_add_text_metrics(rows, rules), materialize(removals), "left")

    def without_removed(own: Column) -> Column:
        return array_join(
            transform(array_except(indices(size(own)), "removed"), lambda at: own[at]),
            "\n",
        )

    words = col("n_words")
    removed_words = coalesce("removed_words", lit(0))
    failed = (words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * words
    )
    depleted = words - removed_words < greatest(
        lit(rules.min_words), rules.min_share_left * words
    )
    cleaned = when(isnotnull("removed"), let(F.split("text", "\n"), without_removed))
    return restore_columns(
        judged,
        docs,
        text=cleaned.when(~col("null_text"), col("text")),
        **{
            name: col(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        },
        base_failed=failed,
        kept=~failed & ~depleted,
        removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
        removed_words=removed_words,
    )


def clean_documents(
    docs: DataFrame, host: str = "source", rules: LineRules = DEFAULT_RULES
) -> DataFrame:
    """The rows that `apply_line_rules` keeps, with their cleaned text and no further columns."""
    rows = stash_columns(docs, doc_id=col("doc_id"), text=col("text"), host=col(host))
    return restore_columns_with_text(
        apply_line_rules(rows, "host", rules).filter("kept"), docs
    )
