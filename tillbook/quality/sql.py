"""The data-quality findings restated in plain DuckDB SQL. Tests compare the two."""

from tillbook.plans.sql import DELIVERED_LINES, with_model_ctes
from tillbook.schema import LINE_COLUMNS

# Whether the rows named "this" and "other" are the same line.
SAME_LINE = " AND ".join(
    f"this.{column} IS NOT DISTINCT FROM other.{column}" for column in LINE_COLUMNS
)

BUSINESS_RULE_VIOLATIONS = """
    SELECT *, is_cancelled <> (invoice[:1] = 'C') AS flag_mismatch,
           line_amount <> quantity * unit_price::DECIMAL(38, 3) AS amount_mismatch,
           quantity * unit_price::DECIMAL(38, 3) AS expected_amount
    FROM curated_transactions WHERE flag_mismatch OR amount_mismatch"""

DUPLICATE_LINES_IMPACT = with_model_ctes(f"""
    SELECT transaction_month, count(*) AS curated_rows, count(nullif(copy_number, 1)) AS extra_rows,
           count(DISTINCT if(copy_number > 1, invoice, NULL)) AS affected_invoices,
           sum(if(copy_number > 1, sold_amount, 0)) AS extra_gross_sales,
           sum(if(copy_number > 1, line_amount, 0)) AS extra_net_value, max(copy_number) AS max_copies
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(LINE_COLUMNS)}) AS copy_number FROM measured)
    GROUP BY 1""")

INCONSISTENT_INVOICES = with_model_ctes(
    """
    SELECT invoice, count(DISTINCT [customer_id]) AS customers, count(DISTINCT country) AS countries,
           count(DISTINCT transaction_month) AS month_count, count(DISTINCT is_cancelled) = 2 AS mixed_flags,
           count(*) AS row_count, sum(line_amount) AS net_recorded_value
    FROM line_model GROUP BY 1 HAVING customers + countries + month_count > 3 OR mixed_flags"""
)

ADJUSTMENT_BREAKDOWN = with_model_ctes("""
    SELECT transaction_month, sign(quantity)::INT AS quantity_sign, sign(unit_price)::INT AS price_sign,
           count(*) AS adjustment_rows, count(DISTINCT stock_code) AS stock_codes,
           sum(quantity)::BIGINT AS net_quantity,
           sum(line_amount) AS adjustment_value
    FROM measured WHERE adjusted GROUP BY 1, 2, 3""")

PRICE_OUTLIER_LINES = with_model_ctes(
    """
    SELECT invoice, stock_code, invoice_timestamp, quantity, unit_price, line_amount, median_price,
           if(unit_price > median_price, 'high', 'low') AS direction
    FROM sales JOIN (
        SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM sales GROUP BY 1 HAVING count(*) >= 10) USING (stock_code)
    WHERE greatest(unit_price, median_price) >= 10 * least(unit_price, median_price)::DECIMAL(38, 3)"""
)

SAMPLED_INVOICES = with_model_ctes("""
    SELECT transaction_month, row_class, invoice, count(*) AS row_count, sum(line_amount) AS recorded_value,
           count(*) OVER stratum AS stratum_invoices
    FROM line_model GROUP BY 1, 2, 3 WINDOW stratum AS (PARTITION BY transaction_month, row_class)
    QUALIFY rank() OVER (stratum ORDER BY sha256(invoice)) <= 25""")

PRODUCT_NET_BRIDGE = with_model_ctes(
    """
    SELECT stock_code, latest_description AS description, count(*) AS adjustment_rows,
           sum(quantity)::BIGINT AS net_quantity, sum(line_amount) AS net_recorded_value
    FROM lines JOIN descriptions USING (stock_code) ANTI JOIN product_performance USING (stock_code) GROUP BY 1, 2"""
)

MONTHLY_GRAIN_BRIDGE = with_model_ctes("""
    WITH placed AS (FROM sales LEFT JOIN order_model USING (customer_id, invoice)),
    by_line AS (
        SELECT transaction_month AS report_month, sum(line_amount) AS gross_sales,
               sum(if(customer_id ISNULL, line_amount, 0)) AS anonymous_sales,
               sum(if(order_month < transaction_month, line_amount, 0)) AS moved_out
        FROM placed GROUP BY 1),
    by_order AS (
        SELECT order_month AS report_month, sum(if(order_month < transaction_month, line_amount, 0)) AS later,
               sum(line_amount) AS ordered
        FROM placed GROUP BY 1)
    SELECT by_line.*, coalesce(later, 0) AS moved_in, coalesce(ordered, 0) AS customer_sales
    FROM by_line LEFT JOIN by_order USING (report_month)""")

BATCH_QUALITY = with_model_ctes(
    """
    SELECT batch_id, count(*) AS row_count, count(order_id) AS sale_rows, count(cancellation_id) AS cancellation_rows,
           count(nullif(adjusted, false)) AS adjustment_rows, count(*) - count(customer_id) AS missing_customer_id_rows,
           count(*) - count(description) AS missing_description_rows, sum(line_amount) AS net_recorded_value,
           count(nullif(invoice_timestamp <= (SELECT max(invoice_timestamp) FROM curated_transactions), false))
               AS backdated_rows,
           count(DISTINCT if(stock_code IN (SELECT stock_code FROM curated_transactions), NULL, stock_code))
               AS new_stock_codes,
           avg((customer_id ISNULL)::INT) - (SELECT avg((customer_id ISNULL)::INT) FROM curated_transactions)
               AS missing_customer_shift
    FROM measured GROUP BY 1""",
    DELIVERED_LINES,
)

BATCH_OVERLAP = f"""
    WITH timed AS (SELECT *, (min(delivered_at) OVER (PARTITION BY batch_id), batch_id) AS arrival FROM batch_lines),
    traced AS (
        SELECT *, CASE WHEN EXISTS (FROM curated_transactions other WHERE {SAME_LINE}) THEN 'history'
                       WHEN EXISTS (FROM timed other WHERE {SAME_LINE} AND other.arrival < this.arrival) THEN 'batch'
                       ELSE 'nowhere' END AS seen_in
        FROM timed this)
    SELECT batch_id, count(*) AS row_count, count_if(seen_in = 'history')::BIGINT AS in_history_rows,
           count_if(seen_in = 'batch')::BIGINT AS in_earlier_batch_rows,
           count_if(seen_in = 'nowhere')::BIGINT AS new_rows,
           sum(if(seen_in = 'nowhere', 0, line_amount)) AS overlap_value
    FROM traced GROUP BY 1"""

SPELLING_VARIANTS = with_model_ctes("""
    SELECT column_name, first(spelling) OVER (same_name ORDER BY count(*) DESC, spelling) AS usual_spelling, spelling,
           count(*) OVER same_name AS spellings, count(*) AS row_count, sum(sold_amount) AS gross_sales
    FROM measured UNPIVOT (spelling FOR column_name IN (stock_code, country, customer_id))
    GROUP BY column_name, spelling
    WINDOW same_name AS (PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' '))))
    QUALIFY spellings > 1""")

INVOICE_NUMBER_GAPS = """
    WITH invoices AS (
        SELECT invoice, min(invoice_timestamp) AS first_seen, max(invoice_timestamp) AS last_seen,
               regexp_replace(invoice, '^[^0-9]+|[^0-9]+$', '', 'g') AS core, rtrim(core, '0123456789') AS series,
               try_cast(core[length(series) + 1:] AS DECIMAL(38, 0)) AS number
        FROM curated_transactions GROUP BY invoice),
    numbers AS (
        SELECT series, number, first(invoice ORDER BY first_seen, invoice) AS opener, min(first_seen) AS opened,
               last(invoice ORDER BY last_seen, invoice) AS closer, max(last_seen) AS closed
        FROM invoices WHERE number IS NOT NULL GROUP BY series, number)
    SELECT 'gap' AS finding, series, lag(number) OVER counter + 1 AS first_missing, number - 1 AS last_missing,
           number - lag(number) OVER counter - 1 AS missing_invoices,
           length(number::VARCHAR) != length((lag(number) OVER counter)::VARCHAR) AS changes_length,
           lag(closer) OVER counter AS invoice_before, lag(closed) OVER counter AS last_seen_before,
           opener AS invoice, opened AS first_seen
    FROM numbers WINDOW counter AS (PARTITION BY series ORDER BY number) QUALIFY missing_invoices > 0
    UNION ALL BY NAME
    SELECT 'unparsed' AS finding, series, invoice, first_seen FROM invoices WHERE number IS NULL"""
