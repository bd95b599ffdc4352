"""Store a corpus as one concatenated array of token ids, sharded, with Elias-Fano encoded document boundaries.

`shards/NAME.bin` contains only little-endian token ids, so a trainer can memory-map it.
`shards/NAME.idx` contains a header (`INDEX_HEADER_FORMAT`) and two Elias-Fano sequences: the documents' token
offsets, and their `doc_id`s relative to the minimum. `manifest` is a Parquet table with one row per shard. Spark
commits it last and each task attempt writes unique file names, so files orphaned by a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from tillworth.llm.arrays import (
    CHUNK_BYTES,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    split_ranges_by_size,
)
from tillworth.llm.columns import doc_id, sanitized_text
from tillworth.llm.elias_fano import EliasFano
from tillworth.llm.fragments import ENCODING_CHUNK_BYTES, FragmentEncoder, Vocabulary
from tillworth.sources.files import to_arrow_uri

MAGIC = b"TOKEF001"
# Header fields: magic bytes, bytes per token id, number of leading documents with a null doc_id, minimum doc_id.
INDEX_HEADER_FORMAT = "<8sBIq"
MANIFEST_SCHEMA = (
    "part int, number int, name string, n_docs long, n_tokens long, index_bytes long"
)
DOCS_PER_SHARD = 2**20
DOCS_PER_READ = 4096


class ShardReader:
    """Random-access reader for one shard, given its URI without the extension. Only the index is held in memory."""

    def __init__(self, uri: str) -> None:
        self._system, self._path = fs.FileSystem.from_uri(uri)
        with self._system.open_input_stream(f"{self._path}.idx") as file:
            index = file.read()
        magic, self._id_bytes, self._unnamed, self._least_doc_id = struct.unpack_from(
            INDEX_HEADER_FORMAT, index
        )
        if magic != MAGIC:
            raise ValueError(f"{uri}.idx is not a token index")
        self._offsets, position = EliasFano.from_bytes(
            index, struct.calcsize(INDEX_HEADER_FORMAT)
        )
        self._doc_ids, _ = EliasFano.from_bytes(index, position)
        if (
            self._system.get_file_info(f"{self._path}.bin").size
            != self.offsets(len(self), len(self)) * self._id_bytes
        ):
            raise ValueError(f"{uri}.bin does not have the size that its index states")

    def __len__(self) -> int:
        return self._doc_ids.size

    def offsets(self, first: int, end: int) -> np.ndarray:
        """Return the starting token offset of each document in [`first`, `end`), followed by the final end offset."""
        return self._offsets.select(first, end + 1).astype(np.int64)

    def doc_ids(self, first: int, end: int) -> pa.Array:
        """Return the `doc_id` of each document in [`first`, `end`)."""
        values = self._doc_ids.select(first, end).view(np.int64) + self._least_doc_id
        return pa.array(values, mask=np.arange(first, end) < self._unnamed)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in [`first`, `end`), using a single range read."""
        start_byte, end_byte = self.offsets(first, end)[[0, -1]] * self._id_bytes
        with self._system.open_input_file(f"{self._path}.bin") as file:
            return np.frombuffer(
                file.read_at(end_byte - start_byte, start_byte), f"<u{self._id_bytes}"
            ).astype("<i4")


def _write_shard(
    uri: str,
    batches: Iterable[pa.RecordBatch],
    encoder: FragmentEncoder,
    end_id: int,
    id_bytes: int,
) -> dict[str, list[int]]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    lengths, doc_id_chunks, n_null_ids = [], [], 0
    with filesystem.open_output_stream(f"{path}.bin") as file:
        for chunk in batches:
            encoding = encoder.encode(chunk["text"])
            file.write(
                np.insert(encoding.ids, encoding.id_offsets[1:], end_id).astype(
                    f"<u{id_bytes}"
                )
            )
            lengths.append(np.diff(encoding.id_offsets) + 1)
            doc_id_chunks.append(chunk["doc_id"].drop_null().to_numpy().copy())
            n_null_ids += chunk["doc_id"].null_count
    offsets = lengths_to_offsets(np.concatenate(lengths))
    doc_ids = np.concatenate(doc_id_chunks)
    min_doc_id = doc_ids[0] if len(doc_ids) else 0
    sequences = [
        EliasFano.of(values).to_bytes()
        for values in (offsets, np.pad(doc_ids - min_doc_id, (n_null_ids, 0)))
    ]
    index = struct.pack(
        INDEX_HEADER_FORMAT, MAGIC, id_bytes, n_null_ids, min_doc_id
    ) + b"".join(sequences)
    with filesystem.open_output_stream(f"{path}.idx") as file:
        file.write(index)
    return {
        "n_docs": [len(offsets) - 1],
        "n_tokens": [int(offsets[-1])],
        "index_bytes": [len(index)],
    }


def _split_by_shard(
    batches: Iterable[pa.RecordBatch], docs_per_shard: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition's rows at shard boundaries, yielding (shard number, batch) pairs."""
    row_offset = 0
    for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
        while len(chunk):
            head = chunk.slice(0, docs_per_shard - row_offset % docs_per_shard)
            yield row_offset // docs_per_shard, head
            row_offset = row_offset + len(head)
            chunk = chunk.slice(len(head))


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> None:
    """Encode each row, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Null or empty text is written as just `end_id`, and long text is never split across shards. Null `doc_id`s sort
    first, and rows that share a `doc_id`, including duplicates, are ordered by text hash. Other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    shards_uri = to_arrow_uri(docs.sparkSession, f"{folder}/shards")
    id_bytes = 2 if max(len(vocabulary.tokens) - 1, end_id) < 2**16 else 4

    def write_partition(batches):
        encoder = FragmentEncoder(vocabulary)
        partition_id = TaskContext.get().partitionId()
        for shard_id, slices in groupby(
            _split_by_shard(batches, docs_per_shard), itemgetter(0)
        ):
            name = f"{partition_id:06d}-{shard_id:04d}-{uuid.uuid4().hex}"
            stats = _write_shard(
                f"{shards_uri}/{name}",
                map(itemgetter(1), slices),
                encoder,
                end_id,
                id_bytes,
            )
            yield pa.record_batch(
                {
                    "part": np.int32([partition_id]),
                    "number": np.int32([shard_id]),
                    "name": [name],
                }
                | stats
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, adding `start`, the total number of tokens in all preceding shards."""
    preceding_shards = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    The checksum is computed over the ids as little-endian 32-bit integers, regardless of their width on disk.
    """
    shards_uri = to_arrow_uri(spark, f"{folder}/shards")

    def read_documents(
        shard: ShardReader, shard_start: int, first: int, end: int
    ) -> pa.RecordBatch:
        offsets = shard.offsets(first, end)
        ids = shard.ids(first, end)
        columns = {
            "doc_id": shard.doc_ids(first, end),
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                crc32(doc_tokens)
                for doc_tokens in np.split(ids, offsets[1:-1] - offsets[0])
            ],
        }
        return pa.record_batch(
            columns
            | ({"ids": to_list_array(ids, offsets - offsets[0])} if with_ids else {})
        )

    def read_partition(batches):
        for entry in (row for batch in batches for row in batch.to_pylist()):
            shard = ShardReader(f"{shards_uri}/{entry['name']}")
            for page_start in range(0, len(shard), DOCS_PER_READ):
                lengths = np.diff(
                    shard.offsets(
                        page_start, min(page_start + DOCS_PER_READ, len(shard))
                    )
                )
                for first, end in split_ranges_by_size(lengths, CHUNK_BYTES // 4):
                    yield read_documents(
                        shard, entry["start"], page_start + first, page_start + end
                    )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    manifest = read_manifest(spark, folder).select("name", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )
