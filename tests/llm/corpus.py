"""Builders for small test corpora. All texts created here are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillworth.llm.fragments import DEFAULT_TOKENIZER
from tillworth.sources.tables import create_local_df

SYLLABLES = "ba ke li mo nu ré sa ti vo zü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one",
    "it's  two\r\n\n'll 12½ <|endoftext|>'s ",
    "ÉTÉ\x0b日本語 🙂\x00 é",
]


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, identical and very long texts; null, extreme and duplicate ids; and a duplicate row."""
    id_edge_cases = [
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]
    duplicates = [(-5, "twice over"), (-5, "twice over"), (-5, "same id, other text")]
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-20),
        *id_edge_cases,
        *duplicates,
        (-6, generate_text("long", long_words)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_schema: str = "",
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and the columns in `extra_schema`.

    Also adds constant columns whose names could collide with an operator's internal columns.
    """
    docs = create_local_df(
        spark,
        list(rows),
        "doc_id long, text string" + (f", {extra_schema}" if extra_schema else ""),
    ).coalesce(3)
    return docs.select(
        "*", *(lit("other").alias(name) for name in ("row", "_0", "a.b", *clashing))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        df._jdf.queryExecution().executedPlan().toString(),
    )
