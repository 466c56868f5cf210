"""Run one corpus job: python -m landfall.llm JOB --data FOLDER --output FOLDER"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import queries
from landfall.llm.chat import format_conversations
from landfall.session import create_session
from landfall.storage.workspace import validate_outputs_absent, persist_parquet


def formatted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations in the `chat_events` log and add their loss masks."""
    return format_conversations(
        queries.read_corpus_table(spark, data_dir, "chat_events")
    )


JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.exact_copies,
        queries.near_copies,
        queries.personal_data,
        queries.quality_scores,
        queries.text_likelihoods,
        queries.piece_round_trip,
        queries.packed_sequences,
        queries.nearest_embeddings,
        formatted_events,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "landfall.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder with the tables <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="the Parquet folder to create")
    args = parser.parse_args(argv)
    spark = create_session(f"landfall {args.job}")
    validate_outputs_absent(spark, args.output)
    persist_parquet(JOBS[args.job](spark, args.data), args.output)


if __name__ == "__main__":
    main()
