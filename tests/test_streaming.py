"""Test that streaming results match batch results regardless of arrival order, restarts and replays."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import samples
from tests.by_hand import control_totals
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import SHOP_LINES, add_table_file, make_deliveries
from tillbook.incremental.loads import apply_load
from tillbook.incremental.totals import QUALITY_TOTALS
from tillbook.operators.partitioning import ROWS_PER_TASK_SETTING
from tillbook.plans.models import analytics_transactions
from tillbook.schema import DELIVERY_COLUMNS
from tillbook.sources import tables
from tillbook.storage.versions import Change, Version
from tillbook.streaming import daily, jobs, refresh, sinks, sql

FILES = samples.make_edge_case_files()
STREAMS = {
    jobs.stream_classify_lines: sql.CLASSIFIED_DELIVERIES,
    jobs.stream_country_performance: sql.DELIVERED_COUNTRY_PERFORMANCE,
    jobs.stream_daily_sales_late_lines: sql.DAILY_SALES_BY_LATENESS,
    jobs.stream_customer_new_repeat: sql.NEW_REPEAT_BY_CUSTOMER,
    jobs.stream_drop_resent_lines: sql.FIRST_DELIVERIES,
    jobs.stream_quick_cancellations: sql.QUICK_CANCELLATIONS,
    jobs.stream_audited_publication: sql.REPORT_SIZES_TO_DATE,
}


def simulate_crash_before_commit(destination):
    """Delete batch 0's commit files to simulate a crash between writing the batch and committing it."""
    commit_files = [
        path for path in destination.rglob("commits/*") if path.name in ("0", ".0.crc")
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_data_and_batch_replay(
    spark, tmp_path, monkeypatch, job
):
    """Split every delivery across two files so that some earlier deliveries and sales arrive out of order."""
    monkeypatch.setattr("tillbook.streaming.cancellations.SALES_PER_PART", 1)
    deliveries = samples.make_edge_case_deliveries()
    destination = tmp_path / "out"
    data_dir = samples.write_tables(
        tmp_path / "data", curated_transactions=SHOP_LINES, batch_lines=deliveries[1::2]
    )
    job(spark, data_dir, str(destination))
    simulate_crash_before_commit(destination)
    add_table_file(data_dir, tables.BATCHES, deliveries[::2])
    assert_matches_sql(job(spark, data_dir, str(destination)), STREAMS[job], data_dir)


def test_late_lines_are_stored_with_all_columns(spark, tmp_path):
    deliveries = make_deliveries(1, "2011-01-14 00:00", *SHOP_LINES)
    data_dir = samples.write_tables(tmp_path / "data", batch_lines=deliveries)
    jobs.stream_daily_sales_late_lines(spark, data_dir, str(tmp_path / "out"))
    late_lines = spark.read.parquet(str(tmp_path / "out" / daily.LATE_LINES_FOLDER))
    assert_same_rows(late_lines.select(*DELIVERY_COLUMNS), deliveries[:3])


def test_running_stream_commits_one_version_per_micro_batch(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path / "data", batch_lines=make_deliveries(1, "2025-01-01", *SHOP_LINES[:4])
    )
    stream = analytics_transactions(
        tables.stream_table(spark, data_dir, tables.BATCHES)
    )
    destination = str(tmp_path / "out")
    query = sinks.merge_into_tables(
        stream, QUALITY_TOTALS.merge, destination, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_table_file(
            data_dir, tables.BATCHES, make_deliveries(2, "2025-01-02", *SHOP_LINES[4:])
        )
        deadline = time.monotonic() + 60
        while Version(spark, destination).number < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    versions = [Version(spark, destination, number) for number in (1, 2)]
    assert [
        QUALITY_TOTALS.read(version).first().curated_rows for version in versions
    ] == [4, 9]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path / "data", batch_lines=make_deliveries(1, "2025-01-01", *SHOP_LINES)
    )
    destination = tmp_path / "out"
    jobs.stream_country_performance(spark, data_dir, str(destination))
    (destination / sinks.CHECKPOINT_FOLDER).rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="lost its progress"):
        jobs.stream_country_performance(spark, data_dir, str(destination))
    assert Version(spark, str(destination)).number == 1


def test_republish_limits_rows_per_task_when_loading_history(
    spark, configure, tmp_path
):
    configure({ROWS_PER_TASK_SETTING: "250"})
    history = samples.build_line_model(
        spark, [samples.line(str(invoice)) for invoice in range(2_000)]
    )
    published = apply_load(refresh.republish, history, str(tmp_path), "history")
    assert_same_rows(
        published.read("product_performance").select(
            "completed_orders", "known_customers"
        ),
        [(2_000, 1)],
    )
    files = tmp_path.glob("data/*/product_totals_counted-*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 500


def test_republish_evaluates_descriptions_once_for_product_and_quality_reports(
    spark, tmp_path
):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(description):
        udf_calls.add(1)
        return description

    lines = samples.build_line_model(spark, samples.SHOP_LINES).withColumn(
        "description", count_calls("description")
    )
    with Change(spark, str(tmp_path)) as change:
        refresh.republish(change, lines)
    for report_name in ("product_performance", "data_quality_summary"):
        assert_same_rows(change.read(report_name), samples.SHOP_REPORTS[report_name])
    assert udf_calls.value == len(samples.SHOP_LINES)
