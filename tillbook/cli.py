"""Command-line interface to inspect or query a source, publish reports, or run a job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import jobs as analysis_jobs
from tillbook.errors import TillbookError
from tillbook.incremental import jobs as incremental_jobs
from tillbook.learning import jobs as learning_jobs
from tillbook.plans import jobs as plan_jobs
from tillbook.plans import models, reports
from tillbook.publishing import audit, publication
from tillbook.publishing import jobs as publishing_jobs
from tillbook.quality import jobs as quality_jobs
from tillbook.session import build_session, create_literal_df
from tillbook.sources import datasets
from tillbook.sources import jobs as source_jobs
from tillbook.storage.formats import FILE_FORMATS, write_options
from tillbook.storage.retention import find_unreferenced_folders
from tillbook.storage.versions import Version
from tillbook.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    source_jobs,
    plan_jobs,
    publishing_jobs,
    quality_jobs,
    analysis_jobs,
    incremental_jobs,
    streaming_jobs,
    learning_jobs,
)

# Register every public function defined in a jobs module as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _load_dataset(spark: SparkSession, options: argparse.Namespace) -> datasets.Dataset:
    return datasets.load_curated(spark, options.source, options.nullability)


def _inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return datasets.dataset_summary(_load_dataset(spark, options))


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines = _load_dataset(spark, options).lines
    if options.name:
        return reports.run_report(lines, options.name)
    return reports.report_overview(reports.run_all_reports(lines))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return models.query_models(_load_dataset(spark, options).lines, options.question)


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    published = publication.export_reports(
        spark, options.source, options.destination, options.nullability, options.format
    )
    report_paths = [(name, *published.folders(name)) for name in reports.REPORTS]
    folders = create_literal_df(spark, report_paths, "report string, folder string")
    return (
        publication.summarize_publication(published)
        .join(folders, "report")
        .orderBy("sort_position")
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return audit.reconcile_reports(
        publication.read_report_tables(
            Version(spark, options.destination, options.version)
        )
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = Version(spark, options.destination, options.version).read(options.table)
    return (
        reports.REPORTS[options.table].ordered(df)
        if options.table in reports.REPORTS
        else df
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return create_literal_df(
        spark,
        zip(find_unreferenced_folders(spark, options.destination, options.keep)),
        "folder string",
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {"destination": options.destination} if options.destination else {}
    return JOBS[options.job](spark, options.data_dir, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output_args.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="of the tables written",
    )
    output_args.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print when there is no --output",
    )

    source_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    source_args.add_argument("source", help="a Parquet file, a folder or a storage URI")
    source_args.add_argument(
        "--allow-optional",
        dest="nullability",
        action="store_const",
        const="data",
        default="strict",
        help="accept required columns that are stored as optional, if they hold no null",
    )

    storage_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    storage_args.add_argument(
        "destination", help="the folder of a publication, or of a job's tables"
    )
    storage_args.add_argument(
        "--version", type=int, help="an earlier version, instead of the latest"
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Audited reporting over invoice lines."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    command = commands.add_parser(
        "inspect",
        parents=[source_args],
        help="check a source's files and show its size",
    )
    command.set_defaults(action=_inspect)

    command = commands.add_parser(
        "report", parents=[source_args], help="compute reports without publishing them"
    )
    command.add_argument(
        "--name",
        choices=reports.REPORTS,
        help="one report in full, instead of an overview",
    )
    command.set_defaults(action=_report)

    command = commands.add_parser(
        "sql", parents=[source_args], help="ask a question of the lines and both models"
    )
    command.add_argument("question", help="Spark SQL")
    command.set_defaults(action=_sql)

    command = commands.add_parser(
        "export",
        parents=[source_args],
        help="reconcile the six reports and publish them",
    )
    command.add_argument("destination", help="the folder of the publication")
    command.set_defaults(action=_export)

    command = commands.add_parser(
        "audit", parents=[storage_args], help="reconcile a publication as it is stored"
    )
    command.set_defaults(action=_audit)

    command = commands.add_parser(
        "show", parents=[storage_args], help="read one stored table"
    )
    command.add_argument("table", help="such as monthly_sales or catalog")
    command.set_defaults(action=_show)

    command = commands.add_parser(
        "unused",
        parents=[output_args],
        help="list the folders that no kept version names",
    )
    command.add_argument(
        "destination", help="the folder of a publication, or of a job's tables"
    )
    command.add_argument(
        "--keep", type=int, default=1, help="how many of the latest versions to keep"
    )
    command.set_defaults(action=_unused)

    command = commands.add_parser(
        "run",
        parents=[output_args],
        help="run a job on the tables of a data folder",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:32}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument("data_dir", help="the folder that holds the tables")
    command.add_argument(
        "--destination",
        metavar="FOLDER",
        help="where the job keeps its tables between runs",
    )
    command.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if input or output is rejected, and 2 for usage errors."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.action is _run and options.destination:
        if "destination" not in inspect.signature(JOBS[options.job]).parameters:
            parser.error(
                f"{options.job} keeps no tables; use --output to save its result"
            )

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except TillbookError as exc:
        print(exc, file=sys.stderr)
        return 1
    except AnalysisException as exc:
        print(exc.getMessage(), file=sys.stderr)
        return 1
    if options.output:
        result.write.save(
            options.output, options.format, **write_options(options.format)
        )
    else:
        result.show(options.rows, truncate=False)
    return 0
