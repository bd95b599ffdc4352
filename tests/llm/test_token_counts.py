"""Tests that incrementally updated token counts match a full re-encode of the edited text."""

import random

from pyspark.sql.functions import array, col, lit, struct

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, library_ids, make_edge_case_rows, generate_text
from tests.llm.test_bpe import TEXT_FRAGMENTS
from tillworth.llm.token_counts import SegmentTree, apply_edits, count_tokens
from tillworth.sources.tables import create_local_df


def edit(start, length, insert):
    return struct(
        lit(start).alias("start"),
        lit(length).alias("length"),
        lit(insert).alias("insert"),
    )


def test_segment_tree_locates_positions_and_updates_sums_on_replace():
    tree = SegmentTree.over([3, 0, 4, 5, 1])
    assert [tree.locate(position) for position in (0, 3, 12)] == [
        (0, 0, 3),
        (2, 3, 7),
        (4, 12, 13),
    ]
    tree.replace(2, 4, [1, 1, 1])
    assert tree == SegmentTree.over([3, 0, 1, 2, 1])
    tree.replace(0, 1, [1] * 6)
    assert tree == SegmentTree.over([1] * 7 + [2, 1])


def test_counts_stay_exact_after_random_edits_to_edge_case_texts(spark, vocabulary):
    rng = random.Random(1)
    rows = []
    edits = []
    expected = []
    fragments = [*TEXT_FRAGMENTS, "word", " and", "endoftext"]
    for doc_id in range(1500):
        text = original = "".join(rng.choices(fragments, k=rng.randrange(80)))
        doc_edits = []
        for _ in range(rng.randrange(6)):
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 2, 40])
            insert = "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 60])))
            doc_edits.append({"start": start, "length": length, "insert": insert})
            text = text[:start] + insert + text[start + length :]
        rows.append((doc_id, original))
        edits.append((doc_id, doc_edits))
        expected.append(
            (
                doc_id,
                text,
                len(library_ids(text)),
                len(library_ids(text)) - len(library_ids(original)),
            )
        )

    edits_df = create_local_df(
        spark,
        edits,
        "doc_id long, edits array<struct<start: long, length: long, insert: string>>",
    )
    counts_df = count_tokens(
        documents(spark, rows), vocabulary, pre_tokens_per_leaf=2
    ).join(edits_df, "doc_id")
    edited_df = apply_edits(counts_df, col("edits"), vocabulary, pre_tokens_per_leaf=2)
    assert_rows_equal(
        edited_df.select("doc_id", "text", "n_tokens", "added_tokens"), expected
    )


def test_persisted_trees_accept_further_edits_and_reencode_only_nearby_text(
    spark, vocabulary, output
):
    text = generate_text("long", 20_000)
    counts_df = count_tokens(documents(spark, [(1, text)]), vocabulary)
    apply_edits(counts_df, array(edit(0, 0, "Preface. ")), vocabulary).write.parquet(
        output
    )
    row = apply_edits(
        spark.read.parquet(output), array(edit(50_009, 3, "x")), vocabulary
    ).first()
    assert row.n_tokens == len(library_ids(f"Preface. {text[:50_000]}x{text[50_003:]}"))
    assert row.reencoded_chars < 600


def test_handles_edge_case_rows_and_edits(spark, vocabulary):
    docs = documents(
        spark, make_edge_case_rows(), clashing=["n_tokens", "edits", "char_sums"]
    )
    counts_df = count_tokens(docs, vocabulary)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(text))) for doc_id, text in make_edge_case_rows()],
    )
    edits = array(
        edit(-3, None, "a"), lit(None), edit(10**9, 5, "z"), edit(None, -1, None)
    )
    expected = [
        (doc_id, len(library_ids(f"a{text or ''}z")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        apply_edits(counts_df, edits, vocabulary).select("doc_id", "n_tokens"), expected
    )
    assert apply_edits(
        count_tokens(docs.limit(0), vocabulary), edits, vocabulary
    ).isEmpty()
