"""Near-duplicate detection as a Jaccard self-join on word shingles, using a MinHash LSH forest.

1. Documents with the same shingle set are collapsed into one variant, so exact duplicates add no further cost.
2. The tries are split into subtries (LSH buckets) at the shortest prefix that the target recall requires. A
   variant that is alone in all of its subtries has no candidates and is pruned.
3. The remaining variants are partitioned into blocks of bounded size, keeping neighbours together. Two blocks
   that share a subtrie form a tile. Each tile is processed by one task, which receives the texts (smaller than
   their shingle sets), sorts their labels, generates candidates by prefix matching and verifies them.
4. Each pair belongs to exactly one tile, which returns link counts and spanning edges rather than the pairs
   themselves. A skewed subtrie is therefore spread over many tasks and still searched in full.

A dense group of near duplicates (the `crowd` column) would produce a quadratic number of tiles. To avoid this,
members that provably form a clique are counted rather than compared, and deduplication also skips pairs that are
already connected.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillworth.llm.arrays import iter_chunks, to_list_array
from tillworth.llm.columns import (
    join_rows,
    restore_columns,
    row_key,
    stash_columns,
    sanitized_text,
)
from tillworth.llm.components import connected_components
from tillworth.llm.forest import LSHForest, consensus, label_connected_components
from tillworth.operators.joins import attach_by_key, filter_by_batch_keys
from tillworth.runtime import materialize

DEFAULT_FOREST = LSHForest()
# Target block size. A variant with more than SHINGLES_PER_UNIT shingles is weighted in proportion to its size.
VARIANTS_PER_BLOCK = 256
SHINGLES_PER_UNIT = 1024
# A group of neighbours that spans more than this many blocks is treated as dense.
DENSE_GROUP_BLOCKS = 8


def _compute_signatures(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute the 128-bit `digest`, the `size` and the `subtries` of each row's shingle set."""

    def compute_partition_signatures(batches):
        for chunk in iter_chunks(batches):
            sets = forest.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "size": list(map(len, sets)),
                    "subtries": to_list_array(
                        forest.subtries(sets).ravel(),
                        np.arange(len(sets) + 1) * forest.trees,
                    ),
                }
            )

    key_type = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(
        compute_partition_signatures,
        f"row {key_type}, digest binary, size long, subtries array<long>",
    )


def _members(variants: DataFrame) -> DataFrame:
    """Return the variants that share `subtries`, each with a `leader`: its smallest neighbour's smallest neighbour.

    The second hop consolidates a loosely connected group under a few leaders, even if not all of its members
    share a subtrie with the smallest one.
    """
    leaves = variants.select("variant", "size", explode("subtries").alias("subtrie"))
    subtrie_stats = leaves.groupBy("subtrie").agg(
        F.min("variant").alias("first"), count("*").alias("leaves")
    )
    members = materialize(
        attach_by_key(
            leaves, subtrie_stats.filter("leaves > 1").drop("leaves"), ["subtrie"]
        )
        .groupBy("variant", "size")
        .agg(F.min("first").alias("least"), collect_list("subtrie").alias("subtries"))
    )
    second_hops = members.filter("least < variant").selectExpr(
        "variant AS least", "least AS leader"
    )
    with_leaders = attach_by_key(
        members,
        filter_by_batch_keys(second_hops, members, ["least"]),
        ["least"],
        "left",
    )
    return materialize(
        with_leaders.selectExpr(
            "variant", "size", "nvl(leader, least) AS leader", "subtries"
        )
    )


def _assign_blocks(members: DataFrame, block_variants: int) -> DataFrame:
    """Hash-partition each leader's members into `parts` blocks, adding each member's `part` and `block` id."""
    weight = F.sum(greatest(col("size") / SHINGLES_PER_UNIT, lit(1)))
    part_counts = (
        members.groupBy("leader")
        .agg(ceil(weight / block_variants).alias("parts"))
        .filter("parts > 1")
    )
    joined = attach_by_key(members, part_counts, ["leader"], "left")
    return joined.selectExpr(
        "*",
        "pmod(xxhash64(variant), nvl(parts, 1)) AS part",
        "xxhash64(leader, part) AS block",
    )


def _find_candidate_blocks(members: DataFrame) -> DataFrame:
    """Pair each member's `block` with every `other` block in its subtries, excluding those of its own `crowd`.

    Members are joined to the leaders in their subtries, which stay few regardless of how many blocks they span.
    If one of those subtries contains most of a leader's blocks, the member is paired with all of that leader's
    blocks. Only the remaining leaders' blocks are looked up individually.
    """
    leaves = members.selectExpr(
        "variant", "block", "leader", "parts", "crowd", "explode(subtries) AS subtrie"
    )
    block_index = leaves.selectExpr(
        "subtrie", "leader AS host", "nvl(parts, 1) AS parts", "block AS other"
    ).distinct()
    block_index = materialize(block_index)
    leaders = block_index.groupBy("subtrie", "host", "parts").agg(
        expr("2 * count(*) > parts AS holds_most")
    )
    matches = materialize(
        attach_by_key(leaves.drop("parts"), leaders, ["subtrie"])
        .filter("crowd IS NULL OR host != leader")
        .groupBy("variant", "block", "host", "parts")
        .agg(
            bool_or("holds_most").alias("visits_all"),
            collect_list("subtrie").alias("subtries"),
        )
    )
    all_parts = matches.filter("visits_all").withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    )
    candidates = all_parts.selectExpr(
        "variant", "block", "xxhash64(host, part) AS other"
    )
    lookups = matches.filter("NOT visits_all").selectExpr(
        "variant", "block", "host", "explode(subtries) AS subtrie"
    )
    if lookups.isEmpty():
        return candidates
    return candidates.union(
        lookups.join(block_index, ["subtrie", "host"])
        .select(candidates.columns)
        .distinct()
    )


def _search_tiles(candidates: DataFrame, forest: LSHForest) -> DataFrame:
    """Return, per tile and linked variant, the linked document count (`links`) and smallest reachable variant (`root`)."""

    def search_tile(tile: pa.Table) -> pa.Table:
        batch = tile.sort_by("variant").combine_chunks().to_batches()[0]
        variants, copies, blocks, others = (
            batch[name].to_numpy() for name in ("variant", "copies", "block", "other")
        )
        pair_mask = (others[:, None] == blocks) & (variants[:, None] < variants)
        linked = (
            forest.links(forest.shingle_sets(batch["text"]), pair_mask)
            if pair_mask.any()
            else pair_mask
        )
        linked |= linked.T
        result = {
            "variant": variants,
            "links": linked @ copies,
            "root": variants[label_connected_components(linked)],
        }
        return pa.table(
            {name: values[result["links"] > 0] for name, values in result.items()}
        )

    tiles = candidates.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        search_tile, "variant long, links long, root long"
    )


def _find_core_members(dense_groups: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the members close enough to the consensus of their group's first block that they must form a clique."""

    def compute_consensus(block: pa.Table) -> pa.Table:
        centroid = consensus(forest.shingle_sets(block["text"].combine_chunks()))
        return pa.table(
            {"leader": block["leader"][:1], "consensus": [centroid.tobytes()]}
        )

    def filter_core_members(batches):
        for chunk in iter_chunks(batches):
            pairs = zip(
                forest.shingle_sets(chunk["text"]),
                chunk["consensus"].to_pylist(),
                strict=True,
            )
            is_core = [
                forest.is_in_core(shingles, np.frombuffer(centroid, np.uint64))
                for shingles, centroid in pairs
            ]
            yield chunk.select(["variant", "copies", "leader"]).filter(is_core)

    centroids = (
        dense_groups.filter("part = 0")
        .groupBy("leader")
        .applyInArrow(compute_consensus, "leader long, consensus binary")
    )
    with_centroids = attach_by_key(dense_groups, centroids, ["leader"])
    return materialize(
        with_centroids.mapInArrow(
            filter_core_members, "variant long, copies long, leader long"
        )
    )


class _SignedCorpus:
    """A corpus with MinHash signatures, grouped into variants (distinct shingle sets)."""

    def __init__(self, docs: DataFrame, forest: LSHForest, block_variants: int) -> None:
        self._forest = forest
        self._block_variants = block_variants
        texts = docs.select(
            row_key().cast("struct<doc_id: long, content: long>").alias("row"),
            sanitized_text(),
        )
        signatures = materialize(_compute_signatures(texts, forest))
        self.rows = signatures.select("row", "digest")
        first_aggs = [first(name).alias(name) for name in ("size", "subtries")]
        deduped = signatures.groupBy("digest").agg(
            count("*").alias("copies"), F.min("row").alias("row"), *first_aggs
        )
        self._variants = materialize(
            deduped.withColumn("variant", monotonically_increasing_id())
        )

        self._members = _members(self._variants)
        member_rows = self._variants.select("row", "variant", "copies").join(
            self._members, "variant", "left_semi"
        )
        self._texts = materialize(
            join_rows(texts, member_rows).drop("row").dropDuplicates(["variant"])
        )
        self._blocks = _assign_blocks(self._members, block_variants).withColumn(
            "crowd", lit(None).cast("long")
        )
        self._crowds = self._blocks.filter(col("parts") > DENSE_GROUP_BLOCKS).select(
            "variant", "leader", "part", "block"
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        return self._texts.join(members.hint("shuffle_hash"), "variant")

    def _search(self, candidates: DataFrame) -> DataFrame:
        return materialize(_search_tiles(self._with_texts(candidates), self._forest))

    def _search_between(self, resolved: DataFrame) -> DataFrame:
        """Search all pairs except those whose two variants have the same `crowd` in `resolved`."""
        # A negative leader id keeps a resolved group's blocks separate from all others.
        regrouped = self._members.join(resolved, "variant", "left").withColumn(
            "leader", expr("nvl(~crowd, leader)")
        )
        return self._search(
            _find_candidate_blocks(
                _assign_blocks(materialize(regrouped), self._block_variants)
            )
        )

    def all_links(self) -> DataFrame:
        """Return search results in the `_search_tiles` schema, counting every link once."""
        if self._crowds.isEmpty():
            return self._search(_find_candidate_blocks(self._blocks))
        cores = _find_core_members(self._with_texts(self._crowds), self._forest)
        totals = cores.groupBy("leader").agg(
            F.min("variant").alias("crowd"), F.sum("copies").alias("documents")
        )
        cores_with_totals = attach_by_key(cores, totals, ["leader"])
        core_links = cores_with_totals.selectExpr(
            "variant", "documents - copies AS links", "crowd AS root"
        )
        return core_links.union(
            self._search_between(cores_with_totals.select("variant", "crowd"))
        )

    def spanning_links(self) -> DataFrame:
        """Return results with the same components as `all_links`, searching adjacent blocks of dense groups first."""
        if self._crowds.isEmpty():
            return self._search(_find_candidate_blocks(self._blocks))
        adjacent = array(
            *(xxhash64("leader", col("part") + offset) for offset in (-1, 0, 1))
        )
        adjacent_links = self._search(
            self._crowds.select("variant", "block", explode(adjacent).alias("other"))
        )
        roots = _find_component_roots(adjacent_links)
        large_components = (
            roots.groupBy("root").count().filter(col("count") > self._block_variants)
        )
        connected = attach_by_key(roots, large_components, ["root"]).selectExpr(
            "variant", "root AS crowd"
        )
        return adjacent_links.union(self._search_between(connected))

    def classes(self, results: DataFrame) -> DataFrame:
        """Return `n_links` and the duplicate class's `first_row` and `class_size` for each linked `digest`."""
        links = results.groupBy("variant").agg(F.sum("links").alias("links"))
        link_exprs = [
            "copies - 1 + nvl(links, 0) AS n_links",
            "nvl(root, variant) AS root",
        ]
        joined = self._variants.join(links, "variant", "left").join(
            _find_component_roots(results), "variant", "left"
        )
        linked = materialize(
            joined.selectExpr("digest", "row", "copies", *link_exprs).filter(
                "n_links > 0"
            )
        )
        classes = linked.groupBy("root").agg(
            F.min("row").alias("first_row"), F.sum("copies").alias("class_size")
        )
        return attach_by_key(linked, classes, ["root"]).select(
            "digest", "n_links", "first_row", "class_size"
        )


def _find_component_roots(results: DataFrame) -> DataFrame:
    """Map each linked `variant` to the smallest variant in its component (`root`), omitting the roots themselves."""
    edges = results.filter("root < variant").selectExpr("variant AS member", "root")
    return connected_components(edges).withColumnRenamed("member", "variant")


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = DEFAULT_FOREST,
    block_variants: int = VARIANTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `n_links` and `class_size` for every row.

    `n_links` counts the other rows with a similarity at or above the threshold, including duplicate rows. A class
    is a connected component of the links, identified by its smallest `doc_id`; null ids sort first.
    Words are split on whitespace and compared in lower case. A text shorter than one shingle links only to
    texts with the same words, so null and empty texts link to each other. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    corpus = _SignedCorpus(docs, forest, block_variants)
    return attach_by_key(
        corpus.rows, corpus.classes(corpus.all_links()), ["digest"], "left"
    ).selectExpr(
        "row.doc_id",
        "nvl(first_row, row).doc_id AS class_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = DEFAULT_FOREST,
    block_variants: int = VARIANTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` class, choosing the smallest `doc_id` and preserving all columns."""
    corpus = _SignedCorpus(docs, forest, block_variants)
    linked = attach_by_key(
        corpus.rows, corpus.classes(corpus.spanning_links()), ["digest"]
    )
    key_counts = linked.groupBy("row", expr("row = first_row AS stays")).count()
    keyed = stash_columns(docs, row=row_key())
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    deduped = join_rows(keyed, duplicate_keys, "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        deduped = deduped.unionByName(
            join_rows(keyed, retained_keys, "left_semi").dropDuplicates(["row"])
        )
    return restore_columns(deduped, docs)
