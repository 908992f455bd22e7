"""Run a built-in corpus job from the command line."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardwarden.llm import jobs
from cardwarden.session import start_session

JOBS = (
    jobs.quality_scores,
    jobs.secret_spans,
    jobs.personal_data_spans,
    jobs.minhash_classes,
    jobs.simhash_groups,
    jobs.embedding_groups,
    jobs.repeated_passages,
    jobs.formatted_chats,
    jobs.language_mixture,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cardwarden.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder or URI of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    options.job(
        SparkSession.getActiveSession() or start_session(), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
