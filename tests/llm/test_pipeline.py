"""Tests that each stage of the corpus pipeline is applied to the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from matchlake.llm.byte_bpe import decode_token_ids
from matchlake.llm.recipe import load_byte_vocabulary
from matchlake.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_injected_documents_are_filtered_at_the_expected_stage(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_docs = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .join(labels_df, "doc_id", "semi")
        .filter("n_chars > 900")
    )
    clean_docs = list(
        {
            row.text[:40]: tuple(row)
            for row in clean_docs.orderBy("doc_id").limit(40).collect()
        }.values()
    )
    first_text = clean_docs[0][1]
    second_text = clean_docs[1][1]
    # Synthetic test documents: one toxic, one low-quality and one duplicate.
    injected = {
        5001: f"idiot {first_text} stupid moron",
        5002: "!! ".join(first_text.upper().split()),
        5003: f" {second_text}\n",
    }
    edge_cases = {
        **dict(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)], start=10_000)),
        None: generate_text(1, 99),
    }
    rows = [
        *clean_docs,
        clean_docs[0],
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in (injected | edge_cases).items()
        ),
    ]
    docs_df = documents(
        spark, rows, SCHEMA, clashing=["score", "copies", "fingerprint", "ids", "size"]
    )

    input_columns = docs_df.columns
    stage_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert [
        sorted(injected.keys() & counts.keys()) for counts in stage_counts[1:4]
    ] == [[5002, 5003], [5003], []]
    assert all(stage_counts[3][row[0]] == 1 for row in clean_docs)
    assert (
        stage_counts[4].keys() <= stage_counts[3].keys()
        and set(stage_counts[4].values()) == {1, 2}
        and stage_counts[5] == stage_counts[4]
    )
    expected_bytes = {row[0]: (row[1] or "").encode() for row in rows}
    decoded_df = docs_df.select(
        "doc_id", decode_token_ids("ids", load_byte_vocabulary())
    )
    assert all(
        decoded == expected_bytes[doc_id] for doc_id, decoded in decoded_df.collect()
    )


def test_empty_tables(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
