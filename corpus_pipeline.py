"""Convert raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in
shared storage, so losing an executor only requires recomputing part of one stage.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from landfall.llm import queries
from landfall.llm.corpus import configure_small_batches
from landfall.llm.exact_dedup import drop_exact_duplicates
from landfall.llm.language import LanguageModel
from landfall.llm.near_dedup import NearDedup
from landfall.llm.packing import pack_documents
from landfall.llm.pii import PiiDetector
from landfall.session import create_session
from landfall.storage.workspace import (
    materialize,
    validate_outputs_absent,
    persist_parquet,
)

MIN_KNOWN_LANGUAGE_RATIO = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents written mostly in the languages learned from the `lang` column.

    Null texts and texts with no letters are dropped. If no row has a language label, all rows
    are dropped; otherwise unlabeled rows are classified like any other.
    """
    configure_small_batches(spark)
    return LanguageModel.fit(docs).keep(docs, MIN_KNOWN_LANGUAGE_RATIO)


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null text is treated as empty, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity).

    Texts with no words never match and are always kept.
    """
    configure_small_batches(spark)
    return NearDedup(shingle_words=5, percent=80).drop(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars`. All rows are kept, and null texts stay null."""
    configure_small_batches(spark)
    redacted_df = PiiDetector.fit_to_patterns(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each text chunk with its token ids and position. Null text yields one end token."""
    configure_small_batches(spark)
    tokenizer_file = queries.get_vocabulary_path(queries.BYTE_BPE_FILE)
    return pack_documents(
        docs, tokenizer_file, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory.

    Extra columns pass through every stage except the last. Empty input produces empty output.
    """
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents.parquet")
    parser.add_argument("output", help="the Parquet folder to create")
    args = parser.parse_args()
    spark = create_session("landfall corpus pipeline")
    validate_outputs_absent(spark, args.output)
    persist_parquet(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
