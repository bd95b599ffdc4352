"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tillworth.llm import near_duplicates
from tillworth.llm.components import connected_components
from tillworth.llm.forest import LSHForest
from tillworth.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tillworth.operators import joins
from tillworth.sources.tables import create_local_df


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left], link_counts[right], merged = (
                link_counts[left] + 1,
                link_counts[right] + 1,
                clusters[left] | clusters[right],
            )
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), n_links, members in zip(rows, link_counts, clusters, strict=True):
        ids = [rows[member][0] for member in members]
        yield doc_id, None if None in ids else min(ids), n_links, len(members)


@pytest.fixture(scope="module")
def rows():
    """Return exact duplicates, a dense cluster near the threshold, a chain, a pair at the threshold, and edge cases."""
    rng = random.Random(6)
    base_words = generate_text("base", 150).split()
    chain_words = generate_text("chain", 300).split()
    threshold_text = generate_text("t", 9)
    dense_cluster = [
        " ".join("edit" if rng.random() < 0.012 else word for word in base_words)
        for _ in range(150)
    ]
    texts = [
        *dense_cluster,
        *(" ".join(chain_words[8 * step :][:100]) for step in range(20)),
        *[generate_text("copy", 30)] * 40,
    ]
    texts += [
        threshold_text,
        threshold_text.rpartition(" ")[0].upper(),
        generate_text("long", 29_000),
        *(generate_text(seed, 40) for seed in range(30)),
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts)]


@pytest.mark.parametrize(
    ("block_variants", "broadcast_bytes"), [(24, 0), (6, joins.MAX_BROADCAST_BYTES)]
)
def test_jaccard_join_matches_brute_force_across_tiles_and_dense_clusters(
    spark, rows, monkeypatch, block_variants, broadcast_bytes
):
    monkeypatch.setattr(joins.attach_by_key, "__defaults__", ("inner", broadcast_bytes))
    docs = documents(spark, rows, clashing=["variant", "class_id", "digest"])
    assert_rows_equal(
        jaccard_join(docs, block_variants=block_variants), brute_force_clusters(rows)
    )


@pytest.mark.parametrize("block_variants", [512, 5])
def test_keeps_one_row_per_cluster_with_and_without_dense_clusters(
    spark, rows, block_variants
):
    docs = documents(
        spark, [row for row in rows if row[0] is not None], clashing=["stays", "count"]
    )
    deduplicated_df = drop_near_duplicates(docs, block_variants=block_variants)
    cluster_ids = {
        cluster_id
        for _, cluster_id, *_ in brute_force_clusters(
            [row for row in rows if row[0] is not None]
        )
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        [*cluster_ids, -5]
    )


def get_block_assignments(spark, subtries):
    """Return the candidate blocks for each variant, given its subtries and a block size of four."""
    rows = [
        (variant, 1, variant_subtries)
        for variant, variant_subtries in enumerate(subtries)
    ]
    members_df = near_duplicates._members(
        create_local_df(spark, rows, "variant long, size long, subtries array<long>")
    )
    blocks_df = near_duplicates._assign_blocks(members_df, 4).selectExpr(
        "*", "bigint(NULL) AS crowd"
    )
    return near_duplicates._find_candidate_blocks(blocks_df).collect()


def test_dense_cluster_joins_do_not_fan_out_per_block(spark, monkeypatch):
    def spy_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    df_class = type(spark.range(0))
    joined_dfs, original_join = [], df_class.join
    monkeypatch.setattr(df_class, "join", spy_join)
    get_block_assignments(
        spark, [[(variant + step) % 8 for step in range(4)] for variant in range(200)]
    )
    assert max(df.count() for df in joined_dfs) <= 4 * 200


def test_variants_are_paired_once_and_only_with_blocks_sharing_a_subtrie(spark):
    subtries = [[1], [1, 2], [2, 3], [3, 4], *[[9]] * 40, [9, 5], [4, 5]]
    candidates = get_block_assignments(spark, subtries)
    block_by_variant = {row.variant: row.block for row in candidates}
    candidate_pairs = {(row.variant, row.other) for row in candidates}
    assert len(candidate_pairs) == len(candidates)
    for left, right in combinations(range(len(subtries)), 2):
        if set(subtries[left]) & set(subtries[right]):
            assert {
                (left, block_by_variant[right]),
                (right, block_by_variant[left]),
            } <= candidate_pairs
    assert {other for variant, other in candidate_pairs if variant == 45} == {
        block_by_variant[3],
        block_by_variant[44],
        block_by_variant[45],
    }


def test_connected_members_pair_only_with_unconnected_blocks_without_join_fan_out(
    spark, monkeypatch
):
    def spy_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    df_class = type(spark.range(0))
    joined_dfs, original_join = [], df_class.join
    monkeypatch.setattr(df_class, "join", spy_join)
    rows = [
        (variant, 1, [1, 2, 3], *((~0, 0) if variant < 100 else (0, None)))
        for variant in range(200)
    ]
    members_df = create_local_df(
        spark,
        rows,
        "variant long, size long, subtries array<long>, leader long, crowd long",
    )
    candidates = near_duplicates._find_candidate_blocks(
        near_duplicates._assign_blocks(members_df, 10)
    ).collect()
    unconnected_blocks = {row.block for row in candidates if row.variant >= 100}
    assert {row.other for row in candidates if row.variant < 100} == unconnected_blocks
    assert len(candidates) == 100 * 10 + 100 * 20
    assert max(df.count() for df in joined_dfs) <= 2 * 3 * 200


def test_empty_table_has_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_shuffled_path_graph_is_one_connected_component(spark):
    nodes = random.Random(8).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] + [
        (101, 100)
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "member long, root long")
    )
    assert_rows_equal(
        components_df, [*((node, 0) for node in range(1, 24)), (101, 100)]
    )


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_pairs_at_threshold_become_candidates_at_target_recall(recall):
    forest = LSHForest(recall=recall, trees=8)
    n_candidates = 0
    texts = [
        generate_text(seed, n_words) for seed in range(1000) for n_words in (54, 44)
    ]
    labels = forest.labels(forest.shingle_sets(pa.array(texts)), forest.depth)
    for pair in np.split(labels, 1000):
        n_candidates += forest.candidates(
            pair, np.array([[False, True], [False, False]])
        ).sum()
    assert n_candidates / 1000 == pytest.approx(
        forest.recall_at(forest.shortest_prefix), abs=0.3 * (1 - recall) + 0.001
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)
