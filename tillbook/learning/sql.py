"""DuckDB reference queries for model evaluation: holdout ground truth and a ``baseline`` prediction."""

from tillbook.plans.sql import with_model_ctes

_AGED_SALES = """
    WITH aged AS (
        SELECT *, (SELECT max(transaction_date) FROM line_model) - transaction_date AS age,
               date_diff('month', transaction_month, (SELECT max(transaction_month) FROM line_model)) AS months_ago
        FROM sales)"""

REPEAT_OUTCOMES = with_model_ctes(f"""{_AGED_SALES}
    SELECT customer_id, min(age) < 90 AS ordered_again, -min(if(age >= 90, age, NULL)) AS baseline
    FROM aged WHERE buyer NOTNULL GROUP BY 1 HAVING max(age) >= 90""")

CANCELLATION_OUTCOMES = with_model_ctes(
    """
    SELECT customer_id, invoice, bool_or(EXISTS (
               FROM lines WHERE is_cancelled AND customer_id = sales.customer_id AND stock_code = sales.stock_code
               AND invoice_timestamp > order_timestamp AND invoice_timestamp <= order_timestamp + INTERVAL 720 HOUR))
           AS cancelled_later, count(*) AS baseline
    FROM sales JOIN order_model USING (customer_id, invoice)
    WHERE (SELECT max(transaction_date) FROM line_model) - order_timestamp::DATE BETWEEN 30 AND 119 GROUP BY 1, 2"""
)

HELD_OUT_DEMAND = with_model_ctes(
    f"""{_AGED_SALES}
    SELECT stock_code, min(transaction_month + to_months((months_ago - back)::INT))::DATE AS forecast_month,
           sum(if(months_ago = back, quantity, 0))::BIGINT AS actual_units,
           sum(if(months_ago = 3, quantity, 0))::BIGINT AS baseline
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM aged) GROUP BY stock_code, back HAVING max(months_ago) >= 3"""
)

PURCHASES = with_model_ctes(
    f"{_AGED_SALES} SELECT DISTINCT customer_id, stock_code, age < 90 AS held_out FROM aged"
)

INVOICE_TOTALS = (
    "SELECT invoice, count(*), sum(line_amount) FROM curated_transactions GROUP BY 1"
)
