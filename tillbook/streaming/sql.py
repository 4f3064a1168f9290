"""Reference batch queries in plain DuckDB SQL. Tests compare each streaming job's output against these."""

from tillbook.plans.sql import DELIVERED_LINES, LINES_TO_DATE, with_model_ctes
from tillbook.schema import LINE_COLUMNS

CLASSIFIED_DELIVERIES = with_model_ctes("FROM line_model", DELIVERED_LINES)
DELIVERED_COUNTRY_PERFORMANCE = with_model_ctes(
    "FROM country_performance", DELIVERED_LINES
)
REPORT_SIZES_TO_DATE = with_model_ctes(
    "SELECT report, row_count, sales_total FROM report_sizes", LINES_TO_DATE
)

DAILY_SALES_BY_LATENESS = with_model_ctes(
    """
    SELECT transaction_date, count_if(NOT late)::BIGINT AS on_time_rows,
           sum(if(late, 0, sold_amount)) AS on_time_gross_sales,
           count_if(late)::BIGINT AS late_rows, sum(if(late, sold_amount, 0)) AS late_gross_sales
    FROM (SELECT *, delivered_at::DATE > transaction_date + 7 AS late FROM measured) GROUP BY 1""",
    DELIVERED_LINES,
)

NEW_REPEAT_BY_CUSTOMER = with_model_ctes(
    """
    SELECT customer_id, invoice AS first_invoice, order_timestamp AS first_order_timestamp,
           order_value AS new_customer_sales,
           count(*) OVER account - 1 AS repeat_customer_orders,
           sum(order_value) OVER account - order_value AS repeat_customer_sales
    FROM order_model WINDOW account AS (PARTITION BY customer_id) QUALIFY customer_order_type = 'new'""",
    DELIVERED_LINES,
)

FIRST_DELIVERIES = f"""
    FROM batch_lines QUALIFY rank() OVER (PARTITION BY {", ".join(LINE_COLUMNS)} ORDER BY delivered_at, batch_id) = 1"""

QUICK_CANCELLATIONS = with_model_ctes(
    """
    SELECT DISTINCT customer_id, stock_code, sales.invoice AS sale_invoice, sales.invoice_timestamp AS sale_timestamp,
           lines.invoice AS cancellation_invoice, lines.invoice_timestamp AS cancellation_timestamp
    FROM sales JOIN lines USING (customer_id, stock_code)
    WHERE lines.is_cancelled
      AND cancellation_timestamp BETWEEN sale_timestamp AND sale_timestamp + INTERVAL 168 HOUR""",
    DELIVERED_LINES,
)
