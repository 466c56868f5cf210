"""Tests for the corpus pipeline. All texts, including the email address, are synthetic."""

import numpy as np
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm.queries import BYTE_BPE_FILE, get_vocabulary_path
from landfall.storage.workspace import materialize
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_rows

SAMPLE_TEXT = " ".join(
    f"the {word} of {i} words" for i, word in enumerate("abcdefghij" * 3)
)


def with_metadata(docs):
    return docs.withColumns({"lang": lit("en"), "n_chars": length("text").cast("long")})


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    rows = [
        (1, "1234 !!"),
        (2, "write to  ann@example.org today"),
        (3, "write to ann@example.org today"),
        (4, SAMPLE_TEXT),
        (5, f"{SAMPLE_TEXT} and more"),
        (6, None),
    ]
    with_metadata(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in collect_rows(packed_df.select("doc_id", "ids"))
    }
    assert decoded_texts == {2: "write to  [EMAIL] today", 4: SAMPLE_TEXT}
    assert packed_df.select("sequence_id").distinct().count() == 1


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_docs, tmp_path):
    docs = with_metadata(odd_docs)
    results = {
        name: materialize(stage(spark, docs, str(tmp_path)), name)
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("packing").where("piece = 0").count() == len(EDGE_CASE_ROWS)
    assert all(df.dtypes == docs.dtypes for df in results.values())
    assert_same_rows(results["pii"], docs)
    dropped_counts = {
        name: len(EDGE_CASE_ROWS) - df.count() for name, df in results.items()
    }
    assert dropped_counts == {
        "language_id": 5,
        "exact_dedup": 5,
        "near_dedup": 2,
        "pii": 0,
    }


def test_empty_table(spark, no_docs, tmp_path):
    with_metadata(no_docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
