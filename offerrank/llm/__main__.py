"""Run one corpus job on a folder of Parquet tables, web archives or token files, and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offerrank.llm import jobs
from offerrank.session import build_session
from offerrank.sources.storage import scratch_scope, store

JOBS = {
    job.__name__: job
    for job in (
        jobs.source_mix,
        jobs.document_licences,
        jobs.benchmark_contamination,
        jobs.embedding_neighbours,
        jobs.document_languages,
        jobs.language_model_scores,
        jobs.document_duplicates,
        jobs.document_toxicity,
        jobs.archived_pages,
        jobs.splittable_archives,
        jobs.token_file_lengths,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "offerrank.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder of the job's input")
    parser.add_argument("--output", required=True, help="folder to write under")
    parser.add_argument(
        "--master", help="Spark master, when not started through spark-submit"
    )
    parser.add_argument(
        "--separator", type=int, help="token files: the id that ends a document"
    )
    parser.add_argument(
        "--dtype",
        default="<u2",
        help="token files: the NumPy type of an id (default: %(default)s)",
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    available_kwargs = {
        "output_dir": args.output,
        "separator": args.separator,
        "dtype": args.dtype,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    if missing := [name for name, value in job_kwargs.items() if value is None]:
        parser.error(f"{args.job} needs --{missing[0]}")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        store(
            job(spark, args.data, **job_kwargs), f"{args.output}/results/{args.job}"
        ).show()


if __name__ == "__main__":
    main()
