"""Detect benchmark contamination in documents with SimHash, using only built-in Spark expressions.

A sliding window of each item size moves over a document one word at a time. Each window's SimHash is looked up
in a multi-index of the item fingerprints, which returns every item of that size within the Hamming radius.
Candidates are then verified by the exact weighted overlap of the two shingle sets.

Nearly all windows contain too few benchmark shingles to reach the threshold with any item. A first pass prunes
them without losing matches, so they are never fingerprinted. It applies a Bloom filter to the corpus shingles
map-side, so few are shuffled even when the benchmark is too large to broadcast. The texts are Bloom-filtered
the same way before they are joined to their candidate windows.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, pairwise
from math import acos, comb, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworth.llm.columns import (
    with_columns_evaluated_once,
    indices,
    join_rows,
    let,
    restore_columns,
    row_key,
    stash_columns,
    total,
    sanitized_text,
)
from tillworth.operators.joins import attach_by_key, salted_join
from tillworth.runtime import materialize

FINGERPRINT_BITS = 64
WORD = r"[\p{L}\p{M}\p{N}]+"
MATCHES = "array<struct<item_id: bigint, similarity: double, start_word: int>>"
# The Bloom filter has at most this many rows of two longs, regardless of key count. Each hash sets a few bits in one row.
SIEVE_SLOTS = 2**20
SIEVE_BITS = 4
RADIUS_RECALL = 0.999


def hamming_radius_for_similarity(similarity: float) -> int:
    """Return the radius that achieves `RADIUS_RECALL` for equal-weight shingle sets with this Jaccard similarity.

    Each bit of two fingerprints differs with probability equal to the angle between the sets over pi (Charikar, 2002).
    """
    p_flip = acos(2 * similarity / (1 + similarity)) / pi
    n_bits = FINGERPRINT_BITS
    cdf = accumulate(
        comb(n_bits, k) * p_flip**k * (1 - p_flip) ** (n_bits - k)
        for k in range(n_bits + 1)
    )
    return next(radius for radius, recall in enumerate(cdf) if recall >= RADIUS_RECALL)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching criteria for benchmark leak detection.

    Words are lowercased runs of letters and digits. Each shingle has `shingle_words` words and is weighted by its
    character length, so sequences of short function words count least. A window matches if its fingerprint is within
    `radius` bits of the item's and its similarity is at least `threshold`. `blocks` affects only the cost of the
    search. If omitted, `radius` is derived from the threshold.

    A single changed word drops a short item far below any useful threshold. A window therefore also matches if it is
    missing no more of the item's weight than `changed_words` substitutions, insertions or deletions can remove, and
    the item's radius is widened accordingly. Items that could lose over half their shingles get no such tolerance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int | None = None
    blocks: int = 5
    changed_words: int = 0

    def __post_init__(self) -> None:
        counts = self.shingle_words - 1, self.radius or 0, self.changed_words
        if not (
            0 < self.threshold <= 1 and min(counts) >= 0 and 2 <= self.blocks <= 64
        ):
            raise ValueError(f"impossible settings: {self}")
        if self.radius is None:
            object.__setattr__(
                self, "radius", hamming_radius_for_similarity(self.threshold)
            )

    @property
    def block_ranges(self) -> list[tuple[int, int]]:
        """The half-open bit range (start, end) of each fingerprint block."""
        return list(
            pairwise(
                FINGERPRINT_BITS * block // self.blocks
                for block in range(self.blocks + 1)
            )
        )


# With three-word shingles, items of eight or more words are still detected when one word is changed.
DEFAULT_SEARCH = LeakSearchConfig(shingle_words=3, changed_words=1)


def _tokenize_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD), 0)


def _shingles(words: Column, width: int) -> Column:
    starts = indices(F.size(words) - width + 1)
    return array_distinct(
        transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start + 1, width))
        )
    )


def _weight(shingles: Column) -> Column:
    return total(transform(shingles, lambda shingle: length(shingle)))


def simhash(shingles: Column) -> Column:
    """Compute the 64-bit SimHash, where each bit is the weighted majority of that bit across the shingle hashes."""

    def build_fingerprint(features: Column, total_weight: Column) -> Column:
        def has_majority(bit: Column) -> Column:
            def add_weight(acc: Column, feature: Column) -> Column:
                return when(feature["hash"].bitwiseAND(bit) == 0, acc).otherwise(
                    acc + feature["weight"]
                )

            return 2 * aggregate(features, lit(0), add_weight) > total_weight

        bits = array(
            *(shiftleft(lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS))
        )
        return total(F.filter(bits, has_majority))

    features = transform(
        shingles, lambda s: struct(xxhash64(s).alias("hash"), length(s).alias("weight"))
    )
    return let(
        features,
        lambda feats: let(
            total(feats["weight"]), lambda weight: build_fingerprint(feats, weight)
        ),
    )


def _block_keys(
    fingerprint: Column, config: LeakSearchConfig, flips: Column, max_flips: int
) -> Column:
    """Return a (`block`, `key`) struct for every key within `flips` bits of each block of the fingerprint."""

    def keys_for_block(block: int, start: int, end: int) -> Column:
        value = shiftrightunsigned(fingerprint, start).bitwiseAND(
            (1 << end - start) - 1
        )
        bits = [1 << bit for bit in range(end - start)]
        masks = ",".join(
            str(sum(flipped))
            for count in range(max_flips + 1)
            for flipped in combinations(bits, count)
        )
        return transform(
            F.filter(
                split(lit(masks), ",").cast("array<long>"),
                lambda mask: bit_count(mask) <= flips,
            ),
            lambda mask: struct(
                lit(block).alias("block"), value.bitwiseXOR(mask).alias("key")
            ),
        )

    return concat(
        *(
            keys_for_block(block, *bit_range)
            for block, bit_range in enumerate(config.block_ranges)
        )
    )


def hamming_radius_join(
    probes: DataFrame, indexed: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return `size`, `fingerprint` and `neighbour` for all fingerprint pairs of equal `size` within the Hamming radius.

    Two fingerprints within the radius differ by at most radius // blocks bits in at least one block. Indexing each
    block under every key within that distance therefore misses no pairs and makes the lookup an equi-join.
    If `indexed` has a `radius` column, it overrides the configured radius.
    """
    radius = col("radius") if "radius" in indexed.columns else lit(config.radius)
    index = indexed.select(
        "size", col("fingerprint").alias("neighbour"), radius.alias("radius")
    )
    flips = floor(col("radius") / config.blocks)
    index_keys = _block_keys(
        col("neighbour"), config, flips, index.agg(F.max(flips)).first()[0] or 0
    )
    index = index.distinct().select("*", inline(index_keys))
    probe_keys = _block_keys(col("fingerprint"), config, lit(0), max_flips=0)
    lookups = (
        probes.select("size", "fingerprint").distinct().select("*", inline(probe_keys))
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("neighbour")))
    matched = attach_by_key(lookups, index, ["size", "block", "key"]).filter(
        distance <= col("radius")
    )
    return matched.select("size", "fingerprint", "neighbour").distinct()


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Compute each item's shingles, total weight, fingerprint and `size` (the number of shingle positions).

    `intact` is the worst-case weight remaining after `changed_words` edits, or null if the item tolerates no edits.
    `radius` is widened to cover the resulting change in the fingerprint.
    """
    width = config.shingle_words
    max_affected = config.shingle_words * config.changed_words
    items = with_columns_evaluated_once(
        benchmark.select(col("item_id").cast("long"), "text"),
        words=_tokenize_words(sanitized_text()),
    )
    items = with_columns_evaluated_once(
        items.filter(F.size("words") >= width), shingles=_shingles(col("words"), width)
    )
    weights = sort_array(
        transform("shingles", lambda shingle: length(shingle)), asc=False
    )
    lost_weight = when(
        F.size("shingles") >= 2 * max_affected, total(F.slice(weights, 1, max_affected))
    ).otherwise(0)
    radii = lit(
        [
            max(config.radius, hamming_radius_for_similarity(percent / 100))
            for percent in range(101)
        ]
    )
    return with_columns_evaluated_once(
        items, weight=total(weights), lost=lost_weight
    ).select(
        "item_id",
        "shingles",
        (F.size("words") - width + 1).alias("size"),
        "weight",
        expr("weight - nullif(lost, 0)").alias("intact"),
        radii[expr("int(100 * (weight - lost) DIV (weight + lost))")].alias("radius"),
        simhash(col("shingles")).alias("fingerprint"),
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, slots: int = SIEVE_SLOTS
) -> DataFrame:
    """Keep rows whose 64-bit `hash` may be in `keys`, using a blocked Bloom filter applied as a broadcast join.

    `slots` must be a power of two. With five keys per slot, the false positive rate is about 1%.
    """
    slot = col("hash").bitwiseAND(slots - 1)
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright(hash, {58 - 6 * i}) & 63))")
        for i in range(SIEVE_BITS)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = keys.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("marked"))
    might_contain = (slot == col("slot")) & (col("marked").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), might_contain).drop("slot", "marked")


def _find_candidate_windows(
    rows: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return, per row, the `start` and `size` of the `windows` that could match an item.

    To match an item, a window needs either the threshold fraction of its weight or the `intact` weight. Each shingle
    is scored by its largest share of the required weight across items of that size, so the sum is an upper bound.
    """
    required_weight = least(config.threshold * col("weight"), "intact").alias("needed")
    shares = materialize(
        items.select("size", required_weight, explode("shingles").alias("shingle"))
        .groupBy(xxhash64(split("shingle", " ")).alias("hash"), "size")
        .agg(F.max(length("shingle") / col("needed")).alias("share"))
    )
    tokenized = with_columns_evaluated_once(rows, words=_tokenize_words(col("text")))
    tokenized = with_columns_evaluated_once(
        tokenized, places=greatest(F.size("words") - config.shingle_words + 1, lit(0))
    )
    shifted = [
        F.slice("words", shift + 1, col("places"))
        for shift in range(config.shingle_words)
    ]
    shingles = tokenized.select(
        "row", "places", posexplode(arrays_zip(*shifted)).alias("at", "shingle")
    )
    hashed = shingles.select("row", "places", "at", xxhash64("shingle").alias("hash"))
    hits = attach_by_key(
        materialize(apply_bloom_filter(hashed, shares)), shares, ["hash"]
    )

    def reaches_threshold(upper_bound: Column) -> Column:
        return F.round(upper_bound, 9) >= 1

    # Common phrases produce hits in most texts. Prune on each text's total before exploding hits to their windows.
    doc_hits = hits.groupBy("row", "places", "size").agg(
        collect_set(struct("at", "share")).alias("hits")
    )
    doc_hits = doc_hits.filter(
        reaches_threshold(
            aggregate("hits.share", lit(0.0), lambda acc, share: acc + share)
        )
    )
    pos, size = col("at"), col("size")
    starts = sequence(
        greatest(pos - size + 1, lit(0)),
        least(pos, greatest(col("places") - size, lit(0))),
    )
    window_hits = doc_hits.select("row", "places", "size", inline("hits")).withColumn(
        "start", explode(starts)
    )
    upper_bounds = window_hits.groupBy("row", "places", "size", "start").agg(
        F.sum("share").alias("bound")
    )
    candidates = upper_bounds.filter(reaches_threshold(col("bound")))
    return candidates.groupBy("row").agg(
        collect_list(struct("start", "size")).alias("windows")
    )


def _filter_candidate_rows(rows: DataFrame, candidate_windows: DataFrame) -> DataFrame:
    """Inner join rows to their candidate `windows`, applying a Bloom filter first to avoid shuffling other texts."""
    row_hash = xxhash64("row").alias("hash")
    prefiltered = apply_bloom_filter(
        rows.select("*", row_hash), candidate_windows.select(row_hash)
    ).drop("hash")
    # Candidates are few but expensive to fingerprint, so their partitions must not be coalesced by byte size.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_rows(prefiltered, candidate_windows.repartition(n_partitions, "row"))


def _fingerprint_windows(candidate_rows: DataFrame, width: int) -> DataFrame:
    """Return one row per window with its `fingerprint` and only its own `words`, not the full text."""

    def slice_windows(words: Column) -> Column:
        return transform(
            "windows",
            lambda w: w.withField(
                "words", F.slice(words, w["start"] + 1, w["size"] + width - 1)
            ),
        )

    windows = candidate_rows.select(
        "row", inline(let(_tokenize_words(col("text")), slice_windows))
    )
    return windows.withColumn("fingerprint", simhash(_shingles(col("words"), width)))


def _find_matches(
    rows: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the sorted `matches` for each `row` that has at least one."""
    width = config.shingle_words
    items = materialize(_prepare_benchmark_items(benchmark, config))
    candidate_rows = _filter_candidate_rows(
        rows, materialize(_find_candidate_windows(rows, items, config))
    )
    windows = materialize(_fingerprint_windows(candidate_rows, width))

    item_lookup = items.selectExpr(
        "item_id",
        "size",
        "intact",
        "fingerprint AS neighbour",
        "shingles AS item_shingles",
    )
    neighbours = salted_join(
        windows,
        materialize(hamming_radius_join(windows, items, config)),
        ["size", "fingerprint"],
    )
    candidates = attach_by_key(neighbours, item_lookup, ["size", "neighbour"])
    shared_weight, union_weight = (
        _weight(op("shingles", "item_shingles"))
        for op in (array_intersect, array_union)
    )
    shingled = with_columns_evaluated_once(
        candidates, shingles=_shingles(col("words"), width)
    )
    scored = with_columns_evaluated_once(
        shingled, shared=shared_weight, similarity=shared_weight / union_weight
    )
    best_matches = (
        scored.filter(
            (col("similarity") >= config.threshold) | (col("shared") >= col("intact"))
        )
        .groupBy("row", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            expr("min_by(start, (-similarity, start)) AS start_word"),
        )
    )
    matches = sort_array(collect_list(struct("item_id", "similarity", "start_word")))
    return best_matches.groupBy("row").agg(matches.alias("matches"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Add `contaminated` and `matches` columns to every row, given a benchmark with `item_id` and `text` columns.

    `matches` lists each leaked item once, with the `similarity` and zero-based `start_word` of its best window;
    ties go to the earliest. A document shorter than an item is treated as one window. Null and empty texts, and items
    shorter than one shingle, never match. Duplicate rows get the same result, and existing columns with the output
    names are overwritten. Long texts are not truncated. Empty input returns no rows, and an empty benchmark leaves
    every document uncontaminated.
    """
    rows = stash_columns(docs, row=row_key(), text=sanitized_text())
    joined = join_rows(
        rows.drop("text"),
        materialize(_find_matches(rows.select("row", "text"), benchmark, config)),
        "left",
    )
    matches = coalesce("matches", array().cast(MATCHES))
    return restore_columns(
        joined, docs, contaminated=isnotnull("matches"), matches=matches
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated and return the rest unchanged."""
    rows = stash_columns(docs, doc_id=col("doc_id"), text=col("text"))
    return restore_columns(
        find_leaks(rows, benchmark, config).filter("NOT contaminated"), docs
    )
