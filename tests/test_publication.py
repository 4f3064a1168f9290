"""Tests that publishing is atomic: readers see all six tables from one reconciled version, even after a failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    SHOP_LINES,
    SHOP_REPORTS,
    line,
    create_lines_df,
    to_parquet_bytes,
    write_files,
)
from tillbook.errors import ReconciliationError, SchemaError
from tillbook.plans.reports import run_all_reports, run_report
from tillbook.publishing import display, jobs, publication
from tillbook.session import create_literal_df
from tillbook.storage.retention import find_unreferenced_folders
from tillbook.storage.versions import Change, Version


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish the reports for SHOP_LINES and return the path. Shared, as no test commits a new version to it."""
    root = tmp_path_factory.mktemp("published")
    batches = {
        "1/a.parquet": to_parquet_bytes(SHOP_LINES[:4]),
        "2/a.parquet": to_parquet_bytes(SHOP_LINES[4:]),
    }
    source = write_files(root / "source", batches)
    publication.export_reports(spark, source, str(root / "new" / "folder"))
    return root / "new" / "folder"


@pytest.fixture(scope="module")
def january_reports(spark):
    reports = run_all_reports(create_lines_df(spark, SHOP_LINES[:5]))
    return {
        name: create_literal_df(spark, df.collect(), df.schema)
        for name, df in reports.items()
    }


def collect_reports(reports):
    return {name: collect_rows(df) for name, df in reports.items()}


def test_export_creates_folders_and_reads_back_in_report_order(spark, published):
    assert (
        collect_reports(publication.read_publication(spark, str(published)))
        == SHOP_REPORTS
    )
    assert set(Version(spark, str(published)).tables) == {
        *SHOP_REPORTS,
        publication.CATALOG,
    }


def test_tables_can_be_queried_under_their_stable_names(spark, published):
    publication.register_publication(spark, str(published))
    for entry in Version(spark, str(published)).read(publication.CATALOG).collect():
        assert_same_rows(spark.table(entry.table_name), SHOP_REPORTS[entry.report])


def test_parquet_schema_preserves_types_and_display_format_metadata(spark, published):
    schema = spark.read.parquet(
        *Version(spark, str(published)).folders("kpi_summary")
    ).schema
    types_and_formats = {
        field.name: (
            field.dataType.simpleString(),
            field.metadata.get(display.METADATA_KEY),
        )
        for field in schema
    }
    assert types_and_formats["gross_sales"] == ("decimal(38,3)", "#,##0.000")
    assert types_and_formats["cancellation_document_rate_pct"] == ("double", "0.00")
    assert types_and_formats["first_transaction_date"] == ("date", "yyyy-mm-dd")
    assert types_and_formats["completed_orders"] == ("bigint", None)


FAULTS = {
    "while writing": (
        lambda df: df.withColumn("gross_sales", F.raise_error("no room").cast("long")),
        "no room",
    ),
    "in the audit": (
        lambda df: df.withColumn("gross_sales", F.col("gross_sales") + 1),
        "rule 4",
    ),
    "in the preconditions": (lambda df: df.union(df), "kpi_summary has 2 rows"),
}


@pytest.mark.parametrize("fault", FAULTS)
def test_failed_publish_leaves_destination_unchanged(
    spark, published, january_reports, fault
):
    inject_fault, message = FAULTS[fault]
    paths_before = sorted(published.rglob("*"))
    faulty_reports = {
        **january_reports,
        "kpi_summary": inject_fault(january_reports["kpi_summary"]),
    }
    with pytest.raises(Exception, match=message):
        publication.publish_atomically(spark, faulty_reports, str(published))
    assert sorted(published.rglob("*")) == paths_before


def test_invalid_source_schema_publishes_nothing(spark, tmp_path):
    source = write_files(
        tmp_path / "source",
        {"a.parquet": to_parquet_bytes(SHOP_LINES, samples.ALL_NULLABLE_SCHEMA)},
    )
    with pytest.raises(SchemaError):
        publication.export_reports(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_uncommitted_refresh_is_not_visible_and_needs_no_cleanup(
    spark, published, january_reports, tmp_path
):
    first_version = publication.publish_atomically(
        spark, january_reports, str(tmp_path)
    )
    new_reports = publication.read_publication(spark, str(published))
    publication.write_report_tables(
        Change(spark, str(tmp_path)),
        {"kpi_summary": new_reports["kpi_summary"].limit(0)},
    )
    assert collect_reports(
        publication.read_publication(spark, str(tmp_path))
    ) == collect_reports(january_reports)

    second_version = publication.publish_atomically(spark, new_reports, str(tmp_path))
    assert (
        collect_reports(publication.read_publication(spark, str(tmp_path)))
        == SHOP_REPORTS
    )
    assert collect_reports(
        publication.read_publication(spark, str(tmp_path), number=1)
    ) == collect_reports(january_reports)
    reverse_diff_df = publication.diff_publications(
        second_version, first_version
    ).filter("report = 'country_performance'")
    assert_same_rows(
        reverse_diff_df.select(
            "row_key", "change_type", "old_gross_sales", "new_gross_sales"
        ),
        [
            ("UK", "changed", 35, 25),
            ("France", "changed", 25, 10),
            ("Germany", "removed", 15, None),
        ],
    )


def test_refresh_updates_manifest_and_leaves_old_folders_unreferenced(
    spark, published, january_reports, tmp_path
):
    def read_gross_sales_via_manifest():
        files = (
            (tmp_path / "tables/tblKpiSummary/manifest")
            .read_text()
            .replace("file:", "")
            .splitlines()
        )
        return pq.read_table(files)["gross_sales"].to_pylist()

    first_version = publication.publish_atomically(
        spark, january_reports, str(tmp_path)
    )
    assert read_gross_sales_via_manifest() == [35]
    publication.publish_atomically(
        spark, publication.read_publication(spark, str(published)), str(tmp_path)
    )
    assert read_gross_sales_via_manifest() == [75]
    assert find_unreferenced_folders(spark, str(tmp_path)) == [
        first_version.folders("kpi_summary")[0].rpartition("/")[0]
    ]
    assert find_unreferenced_folders(spark, str(tmp_path), keep=2) == []


def test_staged_reports_are_published_only_when_reconciled(
    spark, january_reports, tmp_path
):
    staging = str(tmp_path / "staging")
    destination = str(tmp_path / "out")
    countries_df = january_reports["country_performance"]
    with Change(spark, staging) as incomplete_version:
        publication.write_report_tables(
            incomplete_version,
            {**january_reports, "country_performance": countries_df.limit(1)},
        )
    assert collect_rows(
        publication.publish_stored_reports(incomplete_version, destination)
    ) == [(8, 25, 35, -10), (9, 15, 25, -10)]
    assert Version(spark, destination).number == 0

    with Change(spark, staging) as corrected_version:
        publication.write_report_tables(
            corrected_version, {"country_performance": countries_df}
        )
    assert publication.publish_stored_reports(corrected_version, destination).isEmpty()
    assert collect_reports(
        publication.read_publication(spark, destination)
    ) == collect_reports(january_reports)


def test_refresh_does_not_republish_history_only_reports(
    spark, january_reports, tmp_path
):
    deliveries = samples.make_deliveries(1, "2011-03-01", *SHOP_LINES[2:])
    data_dir = samples.write_tables(
        tmp_path / "data", curated_transactions=SHOP_LINES[:2], batch_lines=deliveries
    )
    initial_version = publication.publish_atomically(
        spark, january_reports, str(tmp_path / "out")
    )
    changes_df = jobs.refresh_publication(spark, data_dir, initial_version.root).filter(
        "report = 'monthly_sales'"
    )
    assert collect_rows(changes_df.select("row_key", "change_type")) == [
        ("2011-02-01", "added")
    ]
    assert Version(spark, initial_version.root).number == initial_version.number + 1


def test_export_from_object_store(spark, awkward_data):
    files = samples.make_edge_case_files()
    lines = [
        entry
        for key, file in files.items()
        if key.startswith("curated/")
        for entry in file.lines
    ]
    expected = collect_rows(run_report(create_lines_df(spark, lines), "monthly_sales"))
    assert collect_rows(jobs.export_reports_from_store(spark, awkward_data)) == expected


def test_all_reports_round_trip_through_csv(spark, tmp_path):
    lines = [*SHOP_LINES, line("C9", country="", at="2020-03-08 02:30:00.000001")]
    reports = run_all_reports(create_lines_df(spark, lines))
    version = publication.publish_csv(spark, reports, str(tmp_path))
    assert collect_reports(
        publication.read_publication(spark, str(tmp_path))
    ) == collect_reports(reports)
    (csv_path,) = Path(
        version.folders("country_performance")[0].removeprefix("file:")
    ).glob("*.csv")
    header, *_, last_row = csv_path.read_text().splitlines()
    assert header.split(",") == reports["country_performance"].columns
    assert last_row == '"",0.000,0,,1,10.000,0,10.000'


def test_no_csv_is_written_when_reconciliation_fails(spark, january_reports, tmp_path):
    inconsistent_reports = {
        **january_reports,
        "monthly_sales": january_reports["monthly_sales"].limit(0),
    }
    with pytest.raises(ReconciliationError):
        publication.publish_csv(spark, inconsistent_reports, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\n\r\t\0#a\ufeff\u2028\U0001f600', max_size=5),
        min_size=60,
        max_size=60,
    )
)
@example([*samples.EDGE_CASE_TEXTS, None, '"\0', '\0"'])
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path, texts):
    rows = [(text, i, text) for i, text in enumerate(texts)]
    with Change(spark, str(tmp_path)) as change:
        change.create(
            "texts",
            create_literal_df(spark, rows, "first string, number int, last string"),
            file_format="csv",
        )
    assert_same_rows(change.read("texts"), rows)
