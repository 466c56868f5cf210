"""Tests for per-task memory usage. All texts are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, rpad

import corpus_pipeline
from landfall.llm import tagger
from landfall.llm.arrays import MAX_BATCH_BYTES
from landfall.llm.corpus import (
    ARROW_BYTES_SETTING,
    VECTORED_READS_SETTING,
    configure_small_batches,
)
from landfall.llm.pii import PiiDetector


def test_masking_arrow_batches_do_not_exceed_max_batch_bytes(
    spark, configure, monkeypatch
):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    class FakeDetector:
        def redact(self, docs):
            return docs.withColumn("sent", batch_bytes("text"))

    configure(ARROW_BYTES_SETTING, MAX_BATCH_BYTES)
    spark.conf.unset(ARROW_BYTES_SETTING)
    monkeypatch.setattr(PiiDetector, "fit_to_patterns", lambda docs: FakeDetector())
    text_col = rpad(col("id").cast("string"), 5000, "word ").alias("text")
    masked_df = corpus_pipeline.mask_personal_data(
        spark, spark.range(0, 3000, 1, 1).select(text_col), ""
    )
    peak_bytes, total_chars = masked_df.agg(F.max("sent"), F.sum("n_chars")).first()
    assert peak_bytes <= MAX_BATCH_BYTES and total_chars == 3000 * 5000


def test_packing_arrow_batches_do_not_exceed_one_megabyte(
    spark, configure, monkeypatch
):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def fake_pack_documents(docs, *_):
        return docs.select(batch_bytes("text").alias("sent"))

    configure(ARROW_BYTES_SETTING, MAX_BATCH_BYTES)
    spark.conf.unset(ARROW_BYTES_SETTING)
    monkeypatch.setattr(corpus_pipeline, "pack_documents", fake_pack_documents)
    text_col = rpad(col("id").cast("string"), 5000, "word ").alias("text")
    batch_sizes_df = corpus_pipeline.pack_sequences(
        spark, spark.range(0, 1000, 1, 1).select(text_col), ""
    )
    peak_bytes, row_count = batch_sizes_df.agg(F.max("sent"), count("*")).first()
    assert peak_bytes <= 1 << 20 and row_count == 1000


def test_vectored_reads_are_disabled_unless_set_in_session(spark, configure):
    configure(VECTORED_READS_SETTING, "true")
    configure_small_batches(spark)
    assert spark.conf.get(VECTORED_READS_SETTING) == "true"
    spark.conf.unset(VECTORED_READS_SETTING)
    configure_small_batches(spark)
    assert spark.conf.get(VECTORED_READS_SETTING) == "false"


def test_windowing_peak_memory_is_small_multiple_of_input_size(monkeypatch):
    monkeypatch.setattr(tagger, "decode", lambda weights, symbols: ())
    texts = pa.array(["wörd " * 1000] * 500)
    tracemalloc.start()
    try:
        PiiDetector({})._proposals(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * texts.nbytes
