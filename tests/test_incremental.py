"""Tests that incremental loads are idempotent, atomic and only rewrite the data they affect."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, count_scanned_rows
from tests.samples import (
    SHOP_LINES,
    SHOP_REPORTS,
    add_table_file,
    make_deliveries,
    create_deliveries_df,
    line,
    build_line_model,
    write_tables,
)
from tillbook.errors import StoreError
from tillbook.incremental import jobs, orders, restatements, state, totals
from tillbook.incremental.loads import apply_load, apply_monthly_loads
from tillbook.incremental.totals import MONTHLY_TOTALS, PRODUCT_TOTALS, QUALITY_TOTALS
from tillbook.operators.partitioning import ROWS_PER_TASK_SETTING
from tillbook.plans.models import analytics_transactions
from tillbook.storage.versions import Version


@pytest.fixture
def load(spark, tmp_path):
    return lambda merge, label, lines: apply_load(
        merge, build_line_model(spark, lines), str(tmp_path), label
    )


def test_load_does_not_rewrite_other_month_partitions(load):
    before = load(MONTHLY_TOTALS.merge, "first", SHOP_LINES[:6])
    after = load(MONTHLY_TOTALS.merge, "second", SHOP_LINES[6:])
    assert_same_rows(MONTHLY_TOTALS.read(after), SHOP_REPORTS["monthly_sales"])
    assert after.folders(MONTHLY_TOTALS.table, ["2011-01-01"]) == before.folders(
        MONTHLY_TOTALS.table, ["2011-01-01"]
    )


def test_interrupted_load_is_not_committed_and_retry_is_idempotent(spark, load):
    def merge_then_fail(change, lines):
        PRODUCT_TOTALS.merge(change, lines)
        raise InterruptedError

    before = load(PRODUCT_TOTALS.merge, "first", SHOP_LINES[::2])
    with pytest.raises(InterruptedError):
        load(merge_then_fail, "second", SHOP_LINES[1::2])
    assert Version(spark, before.root).tables == before.tables

    for _ in range(2):
        after = load(PRODUCT_TOTALS.merge, "second", SHOP_LINES[1::2])
        assert after.number == 2
        assert_same_rows(
            PRODUCT_TOTALS.read(after), SHOP_REPORTS["product_performance"]
        )


@pytest.mark.parametrize(
    "changed", [SHOP_LINES[:3], SHOP_LINES[1:3]], ids=["grown", "corrected"]
)
def test_replayed_load_with_changed_content_raises(load, changed):
    load(lambda change, lines: None, "first", SHOP_LINES[:2])
    load(lambda change, lines: None, "first", SHOP_LINES[1::-1])
    with pytest.raises(StoreError, match=f"2 lines.*{len(changed)} lines"):
        load(lambda change, lines: None, "first", changed)


def test_small_load_writes_only_affected_keys_and_prunes_state_scan(
    spark, load, tmp_path, monkeypatch
):
    key_columns = {
        "invoice": F.expr("STRING(1000000 + id DIV 10)"),
        "stock_code": F.expr("STRING(id % 5000)"),
    }
    history_df = (
        build_line_model(spark, [line()])
        .withColumn("id", F.expr("explode(sequence(0, 399999))"))
        .withColumns(key_columns)
    )
    before = apply_load(
        PRODUCT_TOTALS.merge, history_df.drop("id"), str(tmp_path), "history"
    )
    scanned_row_counts = []
    original_unseen = totals.unseen

    def unseen_spy(values, counted, keys):
        scanned_row_counts.append(count_scanned_rows(counted))
        return original_unseen(values, counted, keys)

    monkeypatch.setattr(totals, "unseen", unseen_spy)
    after = load(
        PRODUCT_TOTALS.merge,
        "small",
        [line("1000000", "7"), line("2000000", "7"), line("2000000", "new")],
    )
    assert scanned_row_counts[0] < before.read("product_totals_counted").count() / 8
    assert after.folders("product_totals") == before.folders("product_totals")
    revisions_df = after.read("product_totals_revisions").select(
        "stock_code", "quantity_sold", "completed_orders"
    )
    assert_same_rows(revisions_df, [("7", 82, 81), ("new", 1, 1)])


def test_revisions_are_compacted_periodically(load, monkeypatch):
    monkeypatch.setattr(state, "MAX_REVISIONS", 2)
    for start in range(4):
        version = load(PRODUCT_TOTALS.merge, f"load {start}", SHOP_LINES[start::4])
    assert len(version.folders("product_totals_revisions")) == 1
    assert_same_rows(PRODUCT_TOTALS.read(version), SHOP_REPORTS["product_performance"])


@pytest.mark.parametrize(
    ("wanted", "passed"),
    [("id < 0", 0), ("id BETWEEN 500 AND 899 OR id % 3000 = 0", 404)],
)
def test_key_range_filter_is_selective_for_contiguous_and_isolated_keys(
    spark, wanted, passed
):
    keys_df = spark.range(10_000).withColumn("key", F.format_string("INV-%05d", "id"))
    assert (
        keys_df.filter(
            state.build_key_range_filter(keys_df.filter(wanted), "key")
        ).count()
        == passed
    )
    hashed_df = keys_df.withColumn("key", F.md5("key"))
    assert (
        hashed_df.filter(state.build_key_range_filter(hashed_df, "key")).count()
        == 10_000
    )


def test_empty_load_leaves_summary_unchanged(load):
    load(QUALITY_TOTALS.merge, "first", SHOP_LINES)
    after = load(QUALITY_TOTALS.merge, "second", [])
    assert_same_rows(QUALITY_TOTALS.read(after), SHOP_REPORTS["data_quality_summary"])


def test_key_with_only_cancellations_has_zero_distinct_counts(load):
    version = load(PRODUCT_TOTALS.merge, "first", [line("C1", quantity=-1)])
    assert_same_rows(
        PRODUCT_TOTALS.read(version).select("completed_orders", "known_customers"),
        [(0, 0)],
    )


def test_new_simultaneous_and_backdated_deliveries_merge_exactly_once(spark, tmp_path):
    def merge_deliveries(deliveries):
        lines_df = analytics_transactions(create_deliveries_df(spark, deliveries))
        return apply_monthly_loads(QUALITY_TOTALS.merge, lines_df, str(tmp_path))

    received = []
    for batch_id, delivered_at in enumerate(
        ["2025-01-10", "2025-01-20 04:00:00.5", "2025-01-20 04:00:00.5", "2025-01-15"]
    ):
        received += make_deliveries(batch_id, delivered_at, *SHOP_LINES[batch_id::4])
        assert (
            merge_deliveries(received).number
            == merge_deliveries(received).number
            == batch_id + 1
        )
    assert_same_rows(
        QUALITY_TOTALS.read(merge_deliveries(received)),
        SHOP_REPORTS["data_quality_summary"],
    )
    with pytest.raises(StoreError, match="batch 3 of 2025-01-15"):
        merge_deliveries(received + received[-1:])


def test_late_arriving_line_renumbers_orders_of_affected_customer_only(load):
    history = [
        line("1", at="2024-02-01"),
        line("2", at="2024-03-01"),
        line("3", customer="C2"),
    ]
    before = load(orders.merge_customer_orders, "first", history)
    after = load(
        orders.merge_customer_orders,
        "second",
        [line("2", at="2024-01-01"), line("4", at="2024-04-01")],
    )
    assert_same_rows(
        after.read(orders.ORDER_MODEL.revisions).select("invoice"),
        [("1",), ("2",), ("4",)],
    )
    changes_df = orders.with_change_type(
        orders.ORDER_MODEL.read(after), orders.ORDER_MODEL.read(before)
    )
    assert_same_rows(
        changes_df.select(
            "invoice",
            "order_value",
            "customer_order_number",
            "customer_order_type",
            "change_type",
        ),
        [
            ("2", 20, 1, "new", "updated"),
            ("1", 10, 2, "repeat", "updated"),
            ("4", 10, 3, "repeat", "inserted"),
            ("3", 10, 1, "new", "kept"),
        ],
    )


def test_restatements_are_order_independent_and_do_not_rewrite_other_batches(
    spark, tmp_path
):
    other_batch = make_deliveries(1, "2025-01-01", *SHOP_LINES[:3])
    original_df = create_deliveries_df(
        spark, other_batch + make_deliveries(2, "2025-06-01", *SHOP_LINES[3:])
    )
    before = apply_load(
        restatements.store_batches, original_df, str(tmp_path), "batches"
    )
    earlier = make_deliveries(2, "2025-02-01", *SHOP_LINES[3:6])
    later = make_deliveries(2, "2025-03-01", SHOP_LINES[3], SHOP_LINES[3])
    for restated_batch in (later, earlier, later):
        after = restatements.apply_restatements(
            create_deliveries_df(spark, restated_batch), str(tmp_path)
        )
        assert after.number == 2
    assert_same_rows(after.read(restatements.BATCH_LINES), other_batch + later)
    assert after.folders(restatements.BATCH_LINES, ["1"]) == before.folders(
        restatements.BATCH_LINES, ["1"]
    )


def test_restatement_arriving_before_original_batch_takes_precedence(spark, tmp_path):
    restated_batch = make_deliveries(2, "2025-03-01", SHOP_LINES[0])
    other_batch = make_deliveries(3, "2025-02-01", SHOP_LINES[1])
    restatements.apply_restatements(
        create_deliveries_df(spark, restated_batch), str(tmp_path)
    )
    original_df = create_deliveries_df(
        spark, make_deliveries(2, "2025-02-01", *SHOP_LINES) + other_batch
    )
    version = apply_load(
        restatements.store_batches, original_df, str(tmp_path), "batches"
    )
    assert_same_rows(
        version.read(restatements.BATCH_LINES), restated_batch + other_batch
    )


def test_job_rerun_applies_new_and_restated_batches_without_rewriting_others(
    spark, tmp_path
):
    first_batch, other_batch, new_batch = (
        make_deliveries(batch_id, "2025-01-01", *SHOP_LINES[:3])
        for batch_id in (1, 4094, 5)
    )
    restated_batch = make_deliveries(1, "2025-02-01", SHOP_LINES[4])
    data_dir = write_tables(tmp_path / "data", batch_lines=first_batch + other_batch)
    destination = str(tmp_path / "out")
    jobs.replace_restated_batches(spark, data_dir, destination)
    folders_before = Version(spark, destination).folders(
        restatements.BATCH_LINES, ["4094"]
    )
    add_table_file(data_dir, "batch_lines", new_batch)
    add_table_file(data_dir, "restated_lines", restated_batch)
    assert_same_rows(
        jobs.replace_restated_batches(spark, data_dir, destination),
        restated_batch + other_batch + new_batch,
    )
    assert (
        Version(spark, destination).folders(restatements.BATCH_LINES, ["4094"])
        == folders_before
        != []
    )


def test_initial_load_limits_distinct_count_state_rows_per_task(load, configure):
    configure({ROWS_PER_TASK_SETTING: "500"})
    lines = [
        line(str(i // 10), str(i % 200), customer=f"C{i % 600}") for i in range(4_000)
    ]
    version = load(PRODUCT_TOTALS.merge, "history", lines)
    assert_same_rows(
        PRODUCT_TOTALS.read(version).select("completed_orders", "known_customers"),
        [(20, 3)] * 200,
    )
    rows_per_file_df = (
        version.read("product_totals_counted")
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) < 1_000
