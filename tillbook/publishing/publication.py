"""Run the full refresh and read published reports.

Reports are written first and then audited from storage (write-audit-publish), so the validated data is exactly what
readers get. They are committed atomically; any earlier failure leaves the last successful publication in place.
"""

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import StoreError
from tillbook.operators.joins import union_all
from tillbook.plans.reports import REPORTS, ReportSet, run_all_reports
from tillbook.publishing import audit, catalog, display
from tillbook.session import run_concurrently, create_literal_df
from tillbook.sources.datasets import Nullability, load_curated
from tillbook.storage.paths import StoragePath, escape_glob
from tillbook.storage.versions import Change, Version
from tillbook.storage.workspace import checkpoint_all

CATALOG = "catalog"
TABLE_LOCATIONS = "tables"
COMPARED_REPORTS = ("monthly_sales", "product_performance", "country_performance")

_READ_BACK_METADATA_KEY = "read_back"


def read_report_tables(version: Version) -> dict[str, DataFrame]:
    """Read the reports stored in a version, without sorting their rows."""
    return {name: version.read(name) for name in REPORTS if name in version}


def read_publication(
    spark: SparkSession, destination: str, number: int | None = None
) -> dict[str, DataFrame]:
    """Read the six reports of the current publication, or of version ``number``, each in its report's sort order."""
    version = Version(spark, destination, number)
    return {
        name: report.ordered(version.read(name)) for name, report in REPORTS.items()
    }


def register_publication(spark: SparkSession, destination: str) -> None:
    """Register the current reports as temp views under their stable table names. Call again after a refresh."""
    for name, report_df in read_publication(spark, destination).items():
        report_df.createOrReplaceTempView(catalog.table_name(name))


def write_addresses(version: Version) -> None:
    """Write a manifest of this version's files to each table's fixed location, ``tables/<table name>/manifest``.

    A manifest lists one path per line, the symlink format that Hive and Trino read as a table. Manifests are written
    after the commit, not atomically with it, so use the version for a consistent snapshot of all six tables.
    """

    def write_manifest(name: str) -> None:
        (folder,) = version.folders(name)
        files = sorted(
            file
            for file in StoragePath(version.spark, folder).child_names()
            if file.startswith("part-")
        )
        manifest = StoragePath(
            version.spark,
            f"{version.root}/{TABLE_LOCATIONS}/{catalog.table_name(name)}/manifest",
        )
        manifest.create(
            "".join(f"{folder}/{file}\n" for file in files).encode(), overwrite=True
        )

    run_concurrently(version.spark, write_manifest, REPORTS)


def write_report_tables(
    change: Change, reports: ReportSet, file_format: str = "parquet"
) -> None:
    """Write each report to its own table with display formats, and verify Parquet column types on read-back."""

    def write_table(name: str) -> None:
        change.create(
            name, display.format_report_columns(reports[name]), file_format=file_format
        )
        # CSV has no types to compare; its header is validated on every read.
        if file_format == "parquet":
            written_df = change.spark.read.parquet(
                *map(escape_glob, change.folders(name))
            )
            if written_df.dtypes != reports[name].dtypes:
                raise StoreError(
                    f"{name} reads back as {written_df.dtypes}, not as {reports[name].dtypes}."
                )

    run_concurrently(change.spark, write_table, reports)


def stage_publication(
    change: Change, reports: ReportSet, file_format: str = "parquet"
) -> None:
    """Stage the reports and their catalog in ``change``. Raise if the written tables do not reconcile."""
    write_report_tables(change, reports, file_format)
    staged_reports = {name: change.read(name) for name in reports}
    totals = audit.compute_control_totals(staged_reports)
    audit.require_reconciled_totals(totals)
    change.create(
        CATALOG,
        catalog.build_report_catalog(staged_reports, totals),
        file_format=file_format,
    )
    stats = totals.first()
    change.marks[_READ_BACK_METADATA_KEY] = {
        name: [stats[name], str(stats[f"sales_of_{name}"])] for name in reports
    }
    change.after_commit.append(write_addresses)


def publish_atomically(
    spark: SparkSession,
    reports: ReportSet,
    destination: str,
    file_format: str = "parquet",
) -> Version:
    """Atomically replace the publication at ``destination`` with ``reports`` if they reconcile."""
    with Change(spark, destination) as change:
        stage_publication(change, reports, file_format)
    return change


def publish_csv(spark: SparkSession, reports: ReportSet, destination: str) -> Version:
    """Publish the reports as CSV, reconciling before any write because spreadsheet users open the files directly."""
    checkpointed_reports = dict(
        zip(reports, checkpoint_all(*reports.values()), strict=True)
    )
    audit.reconcile_reports(checkpointed_reports)
    return publish_atomically(spark, checkpointed_reports, destination, "csv")


def publish_stored_reports(source_version: Version, destination: str) -> DataFrame:
    """Publish the reports in ``source_version`` if they reconcile, and return any reconciliation failures."""
    reports = read_report_tables(source_version)
    failures = audit.find_reconciliation_failures(reports)
    if failures.isEmpty():
        publish_atomically(source_version.spark, reports, destination)
    return failures


def export_reports(
    spark: SparkSession,
    source: str | os.PathLike,
    destination: str,
    nullability: Nullability = "strict",
    file_format: str = "parquet",
) -> Version:
    """Validate a source, compute the six reports, reconcile them and publish them atomically."""
    lines = load_curated(spark, source, nullability).for_several_passes().lines
    if file_format == "csv":
        return publish_csv(spark, run_all_reports(lines), destination)
    # Skip sorting, since Parquet reports are sorted on read.
    return publish_atomically(
        spark, run_all_reports(lines, ordered=False), destination, file_format
    )


def summarize_publication(version: Version) -> DataFrame:
    """Return each published table's sort position, stable name, and audited row count and sales total."""
    stats = version.marks[_READ_BACK_METADATA_KEY]
    rows = [
        (
            name,
            position,
            catalog.table_name(name),
            stats[name][0],
            Decimal(stats[name][1]),
        )
        for position, name in enumerate(catalog.TITLES, start=1)
    ]
    schema = "report string, sort_position int, table_name string, row_count long, sales_total decimal(38,3)"
    return create_literal_df(version.spark, rows, schema)


def _read_published_amounts(version: Version, prefix: str) -> DataFrame:
    return union_all(
        version.read(name).select(
            F.lit(name).alias("report"),
            display.row_key(name),
            F.col("gross_sales").alias(f"{prefix}_gross_sales"),
            F.col("net_recorded_value").alias(f"{prefix}_net_value"),
        )
        for name in COMPARED_REPORTS
    )


def diff_publications(old: Version, new: Version) -> DataFrame:
    """Return the months, products and countries that were added, changed or removed between two publications."""
    pairs = _read_published_amounts(old, "old").join(
        _read_published_amounts(new, "new"), ["report", "row_key"], "full"
    )
    is_changed = F.array("old_gross_sales", "old_net_value") != F.array(
        "new_gross_sales", "new_net_value"
    )
    change_type = (
        F.when(F.col("old_gross_sales").isNull(), "added")
        .when(F.col("new_gross_sales").isNull(), "removed")
        .when(is_changed, "changed")
    )
    metrics = ["old_gross_sales", "new_gross_sales", "old_net_value", "new_net_value"]
    return pairs.select(
        "report", "row_key", change_type.alias("change_type"), *metrics
    ).dropna(subset="change_type")
