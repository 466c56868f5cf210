"""Check queries on sample tables against SQL, reference libraries, brute force and held-out rows."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm import queries, sql
from landfall.llm.__main__ import main
from landfall.llm.pii_patterns import PII_KINDS, find_base_spans
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(collect_rows(corpus.select("doc_id", "text")))


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def assert_held_out(result_df, texts, fold, num_folds):
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % num_folds == fold)
        for doc_id in texts
    ]
    assert_same_rows(result_df.select("doc_id", "held_out"), expected)


def test_exact_dedup_cli_matches_sql(spark, learning_dir, tmp_path):
    main(["exact_copies", "--data", learning_dir, "--output", f"{tmp_path}/copies"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copies"), learning_dir, sql.EXACT_DUPLICATES
    )


def test_near_dedup_matches_sql(spark, learning_dir):
    assert_matches_sql(
        queries.near_copies(spark, learning_dir), learning_dir, sql.NEAR_DUPLICATES
    )


def test_nearest_embeddings_recall(spark, large_dir):
    result_df = queries.nearest_embeddings(spark, large_dir)
    columns, exact_rows = run_sql(large_dir, sql.EXACT_NEIGHBOURS)
    pairs = set(collect_rows(result_df.select("query_id", "vec_id")))
    assert result_df.columns == columns and len(pairs) == len(exact_rows)
    assert len(
        pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in exact_rows}
    ) >= 0.9 * len(exact_rows)


def test_packed_sequences(spark, learning_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path(queries.BYTE_BPE_FILE))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_sequences(spark, learning_dir).collect()
    token_counts = Counter()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        len({piece.sequence_id for piece in pieces})
        <= 1.01 * token_counts.total() / 1024
    )


def test_sentencepiece_round_trip(spark, learning_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    encoded = tokenizer.encode(list(texts.values()), add_bos=True, add_eos=True)
    expected = [
        (
            doc_id,
            len(ids),
            digest(np.array(ids, "<u4")),
            digest(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in zip(texts, encoded)
    ]
    result_df = queries.piece_round_trip(spark, learning_dir)
    assert_same_rows(result_df.drop("boundaries_crc32"), expected)


def test_pii_detection_has_no_false_positives_on_clean_documents(
    spark, learning_dir, texts
):
    expected = []
    for doc_id, text in texts.items():
        spans = find_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = [sum(span.kind == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (doc_id, *counts, digest(serialized_spans.encode()), serialized_spans)
        )
    assert_same_rows(queries.personal_data(spark, learning_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, learning_dir, corpus, texts):
    result_df = queries.document_languages(spark, learning_dir)
    assert_held_out(result_df, texts, 2, 4)
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert (
        result_df.where("held_out")
        .join(corpus, "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        > 0.99
    )


def test_quality_predictions_on_held_out_documents(spark, learning_dir, texts):
    result_df = queries.quality_scores(spark, learning_dir)
    assert_held_out(result_df, texts, 0, 5)
    labels_df = queries.read_corpus_table(spark, learning_dir, "labels")
    mean_predictions_df = (
        result_df.where("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    assert dict(collect_rows(mean_predictions_df)) == pytest.approx(
        {0: 0, 1: 1}, abs=0.1
    )


def test_held_out_likelihood_beats_unigram_baseline(spark, learning_dir, texts):
    result_df = queries.text_likelihoods(spark, learning_dir)
    assert_held_out(result_df, texts, 2, 7)
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert result_df.where("held_out").agg(gain_per_token).first()[0] > 0.2
