"""DuckDB reference queries that fully recompute each result. Tests compare the incremental output with them."""

from tillbook.plans.sql import (
    HISTORY_LINES,
    ORDER_MODEL,
    LINES_TO_DATE,
    with_model_ctes,
)

MONTHLY_SALES_TO_DATE = with_model_ctes("FROM monthly_sales", LINES_TO_DATE)
PRODUCT_PERFORMANCE_TO_DATE = with_model_ctes("FROM product_performance", LINES_TO_DATE)

CUSTOMER_ORDERS_TO_DATE = f"""
    SELECT now.*, if(was.order_value ISNULL, 'inserted', if(was = now, 'kept', 'updated')) AS change_type
    FROM ({with_model_ctes("FROM order_model", LINES_TO_DATE)}) now
    LEFT JOIN ({ORDER_MODEL}) was ON was.customer_id = now.customer_id AND was.invoice = now.invoice"""

BACKFILLED_CUSTOMER_MONTHLY = with_model_ctes(
    f"""
    WITH relabelled AS (
        SELECT now.order_month FROM order_model now JOIN ({ORDER_MODEL}) was USING (customer_id, invoice)
        WHERE was.customer_order_type = 'new' AND now.customer_order_type = 'repeat')
    SELECT *, (SELECT count(*) FROM relabelled WHERE order_month = report.order_month) AS relabelled_orders
    FROM customer_monthly report""",
    f"{HISTORY_LINES} UNION ALL FROM archive_transactions",
)

RESTATED_BATCHES = """
    (FROM restated_lines QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY batch_id))
    UNION ALL FROM batch_lines ANTI JOIN restated_lines USING (batch_id)"""
