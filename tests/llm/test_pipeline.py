"""Tests that each stage of the corpus pipeline processes the output of the previous stage."""

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    library_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from tillworth.llm.queries import SECRET_SETTING
from tillworth.runtime import materialize
from tillworth.sources.tables import create_local_df

BENCHMARK_ITEM = generate_text("item", 20)
# Synthetic email address.
EMAIL_ADDRESS = "someone@mail.example.com"


def write_tables(spark, directory, rows):
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    rows_with_metadata = [(*row, None, "site", None) for row in rows]
    docs = documents(
        spark,
        rows_with_metadata,
        "lang string, source string, n_chars long",
        ["kept", "matches", "ids"],
    )
    docs.write.parquet(f"{directory}/documents.parquet")
    return docs


def test_every_stage_takes_effect(spark, output, set_conf):
    set_conf(SECRET_SETTING, "made-up key")
    texts = [
        generate_text(0, 99),
        generate_text(0, 98),
        f"{generate_text(2, 50)} {BENCHMARK_ITEM}",
        f"{generate_text(3, 50)} {EMAIL_ADDRESS}",
        "spam " * 50,
    ]
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"Menu\n{text}") for doc_id, text in enumerate(texts)),
        *[(None, generate_text(9, 30))] * 2,
    ]
    docs = original_docs = write_tables(spark, output, rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    doc_ids_by_stage = []
    for _, stage in filters:
        docs = materialize(stage(spark, docs, output))
        assert docs.dtypes == original_docs.dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, None, -6, 0, 1, 2, 3],
        [None, -6, 0, 2, 3],
        [None, -6, 0, 3],
        [None, -6, 0, 3],
    ]

    decoded = {
        row.doc_id: library_tokenizer().decode(row.ids)
        for row in encode(spark, docs, output).collect()
    }
    assert decoded[0] == texts[0]
    assert len(decoded[3]) == len(texts[3])
    assert EMAIL_ADDRESS not in decoded[3]


def test_pipeline_handles_empty_corpus(spark, output, set_conf):
    set_conf(SECRET_SETTING, "made-up key")
    write_tables(spark, output, [])
    assert corpus_pipeline.run(spark, output).isEmpty()
