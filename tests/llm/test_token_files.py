"""Tests that token files round-trip in order, using an index of only a few bits per document."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, library_ids, make_edge_case_rows, generate_text
from tillworth.llm.elias_fano import EliasFano
from tillworth.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_token_files,
)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(1, 300),
    st.data(),
)
def test_select_returns_any_range_of_serialized_sequence(base_values, repeats, data):
    values = np.array(sorted(base_values * repeats), np.uint64)
    serialized = b"before" + EliasFano.of(values).to_bytes()
    sequence, end_offset = EliasFano.from_bytes(serialized, len(b"before"))
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert end_offset == len(serialized)
    assert sequence.select(start, end).tolist() == values[start:end].tolist()


def test_bits_per_offset_is_about_log2_of_mean_length_plus_two():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    assert 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < 10 + 2.2


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_contain_every_row_in_id_order(
    spark, vocabulary, output, end_id, dtype
):
    rows = [
        *make_edge_case_rows(),
        *((3 * i, generate_text(i, i % 9) + "!") for i in range(700, 0, -1)),
    ]
    output_dir = f"{output}/with space"
    write_token_files(
        documents(spark, rows, clashing=["ids", "start"]),
        output_dir,
        vocabulary,
        end_id,
        docs_per_shard=300,
    )
    # Simulate a partial file left behind by a failed task.
    Path(output_dir, "shards", "000000-0000-lost.bin").write_bytes(b"half")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert sorted(map(repr, ((row.doc_id, row.ids) for row in actual))) == sorted(
        repr((doc_id, [*library_ids(text), end_id])) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(key for key, _ in rows if key is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(row.ids) for row in actual]
    ).tolist()
    assert all(row.ids_crc32 == crc32(np.array(row.ids, "<u4")) for row in actual)

    shard_paths = [
        Path(output_dir, "shards", row.name)
        for row in read_manifest(spark, output_dir).orderBy("start").collect()
    ]
    all_tokens = np.concatenate(
        [np.fromfile(f"{path}.bin", dtype) for path in shard_paths]
    )
    assert len(shard_paths) >= 3
    assert all_tokens.tolist() == [token for row in actual for token in row.ids]
    assert ShardReader(shard_paths[0].as_uri()).ids(7, 8).tolist() == actual[7].ids
    Path(f"{shard_paths[0]}.bin").write_bytes(b"")
    with pytest.raises(ValueError, match="size"):
        ShardReader(shard_paths[0].as_uri())


def test_empty_table_produces_no_shards(spark, vocabulary, output):
    write_token_files(documents(spark, []), output, vocabulary, end_id=0)
    assert read_token_files(spark, output).isEmpty()
