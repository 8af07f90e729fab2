"""Run a ready-made corpus job on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidewire.llm import plans
from tidewire.workspace import temporary_tables

JOBS = (
    plans.document_languages,
    plans.quality_selection,
    plans.document_toxicity,
    plans.document_near_duplicates,
    plans.similar_documents,
    plans.repeated_passages,
    plans.embedding_near_duplicates,
    plans.embedding_neighbours,
    plans.source_mix,
    plans.document_pieces,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``. The master and other settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("tidewire-corpus").getOrCreate()
    with temporary_tables():
        args.job(spark, args.data).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tidewire.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    return parser
