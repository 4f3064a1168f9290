"""Jobs that audit and publish reports from the tables in a data directory.

Jobs that need a current publication first publish the history table's reports if the destination has none.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.reports import REPORTS, run_all_reports
from tillbook.publishing import audit, display, publication, row_checks
from tillbook.sources import tables
from tillbook.storage.versions import Version
from tillbook.storage.workspace import resolve_output_folder


def _publish_history(
    spark: SparkSession, data_dir: str, destination: str | None
) -> Version:
    source_path = tables.table_path(data_dir, tables.HISTORY)
    output_dir = resolve_output_folder(spark, destination, "publication")
    return publication.export_reports(
        spark, source_path, output_dir, nullability="data"
    )


def _get_or_create_publication(
    spark: SparkSession, data_dir: str, destination: str | None
) -> Version:
    current_version = Version(
        spark, resolve_output_folder(spark, destination, "publication")
    )
    return (
        current_version
        if current_version.number
        else _publish_history(spark, data_dir, current_version.root)
    )


def audit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the six reports built from the history table and return the result of each rule."""
    return audit.reconcile_reports(
        run_all_reports(tables.read_table(spark, data_dir, tables.HISTORY))
    )


def export_reports(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run a full refresh from the history table and return a summary of the published reports."""
    return publication.summarize_publication(
        _publish_history(spark, data_dir, destination)
    )


def export_reports_from_store(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run a full refresh from the bucket's curated folder and return the published monthly report."""
    output_dir = resolve_output_folder(spark, destination, "publication")
    published_version = publication.export_reports(
        spark, tables.restore_curated_folder(spark, data_dir), output_dir
    )
    return REPORTS["monthly_sales"].ordered(published_version.read("monthly_sales"))


def refresh_publication(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish reports for all lines to date and return the metrics that changed from the previous version."""
    previous_version = _get_or_create_publication(spark, data_dir, destination)
    reports = run_all_reports(tables.read_lines_to_date(spark, data_dir), ordered=False)
    new_version = publication.publish_atomically(spark, reports, previous_version.root)
    return publication.diff_publications(previous_version, new_version)


def report_catalog(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Read the catalog stored with the six tables of the current publication."""
    return _get_or_create_publication(spark, data_dir, destination).read(
        publication.CATALOG
    )


def format_report_columns(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Render every formatted cell of the current publication using the stored display format metadata."""
    return display.render_cells(
        publication.read_report_tables(
            _get_or_create_publication(spark, data_dir, destination)
        )
    )


def check_report_rows(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run row-level checks on the current publication to catch errors that control totals cannot detect."""
    return row_checks.check_report_rows(
        publication.read_report_tables(
            _get_or_create_publication(spark, data_dir, destination)
        )
    )


def write_report_tables_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the six reports as CSV and return the product report read back from the output."""
    reports = run_all_reports(tables.read_table(spark, data_dir, tables.HISTORY))
    published_version = publication.publish_csv(
        spark, reports, resolve_output_folder(spark, destination, "spreadsheets")
    )
    return REPORTS["product_performance"].ordered(
        published_version.read("product_performance")
    )
