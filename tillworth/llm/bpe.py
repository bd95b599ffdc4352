"""BPE encoding and decoding of a corpus, with token ids that match the tokenizers library.

Both are map-only operations with no shuffle. See `fragments` for how a task splits and encodes its texts.
Extra input columns are ignored, regardless of their names.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworth.llm.arrays import (
    CHUNK_BYTES,
    iter_chunks,
    to_list_array,
    split_ranges_by_size,
)
from tillworth.llm.columns import doc_id, sanitized_text
from tillworth.llm.fragments import (
    ENCODING_CHUNK_BYTES,
    FragmentEncoder,
    Vocabulary,
    decode_token_ids,
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize every row, including duplicates, and return `doc_id` and `ids`.

    Null or empty text produces no ids, text is never truncated, and empty input produces empty output.
    With `round_trip`, the ids are also decoded into a `decoded` column in the same pass.
    """

    def encode_partition(batches):
        encoder = FragmentEncoder(vocabulary)
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            encoding = encoder.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": to_list_array(encoding.ids, encoding.id_offsets),
            }
            if round_trip:
                columns["decoded"] = decode_token_ids(vocabulary, columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return docs.select(doc_id(), sanitized_text()).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`, keeping special tokens in the text.

    A null array decodes to an empty string, null and unknown ids are skipped, and an incomplete UTF-8
    sequence becomes U+FFFD.
    """

    def decode_partition(batches):
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES // 4
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": decode_token_ids(vocabulary, chunk["ids"]),
                    }
                )

    ids = col("ids").cast("array<int>")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_partition, "doc_id long, text string"
    )
