"""``python -m tillbook.llm JOB DATA_DIR OUTPUT`` runs a corpus job and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import jobs
from tillbook.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.document_languages,
        jobs.document_toxicity,
        jobs.near_copy_classes,
        jobs.embedding_classes,
        jobs.document_fingerprints,
        jobs.document_likelihoods,
        jobs.document_token_counts,
        jobs.token_round_trips,
        jobs.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillbook.llm",
        epilog="jobs:\n"
        + "\n".join(f"  {name:24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("data_dir", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
