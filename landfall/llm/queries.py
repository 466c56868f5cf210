"""Queries that run each operator on a full table in a data directory with production parameters.

Vocabulary files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from landfall.llm import exact_dedup, packing, sentence_pieces
from landfall.llm.corpus import in_fold
from landfall.llm.language import LanguageModel
from landfall.llm.near_dedup import NearDedup
from landfall.llm.neighbours import ForestIndex
from landfall.llm.pii import PiiDetector
from landfall.llm.pii_patterns import PII_KINDS
from landfall.llm.quality import QualityModel
from landfall.llm.word_model import WordModel
from landfall.sources.tables import get_table_location
from landfall.storage.files import escape_glob

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

MIN_QUALITY_SCORE = 0.3

NUM_NEIGHBOURS = 20
IDS_PER_QUERY = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(get_table_location(data_dir, table_name)))


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.tokenize_and_split_documents(
        docs_df, get_vocabulary_path(BYTE_BPE_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums_df, SEQUENCE_TOKENS, docs_df.count())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids, decoded text and source spans."""
    model_file = get_vocabulary_path(PIECE_MODEL_FILE)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return sentence_pieces.encode_documents(
        docs_df, model_file, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        crc32("boundaries").alias("boundaries_crc32"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity (>= 0.8) of four-word shingles."""
    return NearDedup(shingle_words=4).find(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the corpus from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageModel.fit(docs_df.where(~held_out)).identify("text")
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        "verdict.lang_pred",
        "verdict.score",
        to_json("verdict.proportions").alias("proportions"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = QualityModel.fit(
        docs_df, labels_df.select("doc_id", col("quality").alias("label"))
    )
    score = model.assess("text").score.alias("score")
    scored_df = docs_df.select("doc_id", held_out.alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 1/7 of the corpus from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scored_df = WordModel.fit(docs_df.where(~held_out)).score(docs_df)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.where(col("vec_id") % IDS_PER_QUERY == 0)
    return ForestIndex.build(vectors_df, NUM_NEIGHBOURS).search(queries_df)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    docs_df = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs_df.select(
        "doc_id", PiiDetector.fit_to_patterns(docs_df).spans("text").alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span.base)
    return spans_df.select(
        "doc_id",
        *[count_spans(pattern_spans, kind).alias(f"n_{kind}") for kind in PII_KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
