"""The models and reports restated in plain DuckDB SQL, with no thought for scale. Tests compare the two."""

HISTORY_LINES = "SELECT * FROM curated_transactions"
DELIVERED_LINES = "SELECT * FROM batch_lines"
LINES_TO_DATE = f"{HISTORY_LINES} UNION ALL SELECT * EXCLUDE (batch_id, delivered_at) FROM batch_lines"

# Everything that follows from a relation called lines. Besides the line model's own columns, "measured"
# has what each line contributes to each measure.
_MODEL_CTES = """
line_model AS (
    SELECT *, invoice_timestamp::DATE AS transaction_date,
           make_date(year(invoice_timestamp), month(invoice_timestamp), 1) AS transaction_month,
           if(is_cancelled, 'cancellation',
              if(least(quantity, unit_price) > 0, 'sale', 'other_adjustment')) AS row_class
    FROM lines),
measured AS (
    SELECT *, row_class = 'sale' AS sold, row_class = 'other_adjustment' AS adjusted,
           if(sold, line_amount, 0) AS sold_amount, if(is_cancelled, abs(line_amount), 0) AS cancelled_amount,
           if(sold, invoice, NULL) AS order_id, if(is_cancelled, invoice, NULL) AS cancellation_id,
           if(sold, customer_id, NULL) AS buyer
    FROM line_model),
sales AS (SELECT * FROM measured WHERE sold),
order_model AS (
    SELECT customer_id, invoice, min(invoice_timestamp) AS order_timestamp, min(transaction_month) AS order_month,
           sum(line_amount) AS order_value,
           rank() OVER (PARTITION BY customer_id ORDER BY min(invoice_timestamp), invoice) AS customer_order_number,
           if(customer_order_number > 1, 'repeat', 'new') AS customer_order_type
    FROM sales WHERE buyer NOTNULL GROUP BY 1, 2),
figures AS (
    SELECT transaction_month, country, stock_code, count(*) AS lines, count(order_id) AS sold_lines,
           count(cancellation_id) AS cancelled_lines, coalesce(sum(sold_amount), 0) AS gross_sales,
           coalesce(sum(cancelled_amount), 0) AS cancellation_value,
           coalesce(sum(line_amount), 0) AS net_recorded_value,
           count(DISTINCT order_id) AS completed_orders, count(DISTINCT cancellation_id) AS cancellation_documents,
           count(DISTINCT buyer) AS known_customers, sum(if(sold, quantity, 0))::BIGINT AS quantity_sold,
           sum(if(is_cancelled, abs(quantity::BIGINT), 0))::BIGINT AS cancelled_quantity,
           if(completed_orders = 0, NULL, round(gross_sales::DOUBLE / completed_orders * 1e3) / 1e3)
               AS average_order_value,
           min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
    FROM measured GROUP BY GROUPING SETS (CUBE (transaction_month, country), stock_code)),
descriptions AS (
    SELECT DISTINCT ON (stock_code) stock_code, coalesce(description, '(missing description)') AS latest_description
    FROM lines ORDER BY stock_code, description ISNULL, invoice_timestamp DESC, description DESC),
kpi_summary AS (
    SELECT lines AS curated_rows, sold_lines AS sale_rows, cancelled_lines AS cancellation_rows,
           lines - sold_lines - cancelled_lines AS adjustment_rows, gross_sales, net_recorded_value, completed_orders,
           average_order_value, cancellation_documents,
           round(1e2 * cancellation_documents / nullif(cancellation_documents + completed_orders, 0) * 1e2) / 1e2
               AS cancellation_document_rate_pct,
           known_customers, first_transaction_date, last_transaction_date
    FROM figures WHERE transaction_month ISNULL AND country ISNULL AND stock_code ISNULL),
monthly_sales AS (
    SELECT transaction_month, gross_sales, cancellation_value, net_recorded_value, completed_orders,
           cancellation_documents, known_customers
    FROM figures WHERE transaction_month NOTNULL AND country ISNULL),
product_performance AS (
    SELECT stock_code, latest_description AS description, quantity_sold, gross_sales, completed_orders,
           known_customers, cancelled_quantity, cancellation_value, net_recorded_value
    FROM figures JOIN descriptions USING (stock_code) WHERE sold_lines + cancelled_lines > 0),
country_performance AS (
    SELECT country, gross_sales, completed_orders, average_order_value, cancellation_documents, cancellation_value,
           known_customers, net_recorded_value
    FROM figures WHERE country NOTNULL AND transaction_month ISNULL),
customer_monthly AS (
    SELECT order_month, count(DISTINCT customer_id) AS active_known_customers, count(invoice) AS known_customer_orders,
           sum(is_new)::BIGINT AS new_customer_orders, sum(1 - is_new)::BIGINT AS repeat_customer_orders,
           sum(order_value * is_new) AS new_customer_sales, sum(order_value * (1 - is_new)) AS repeat_customer_sales
    FROM (SELECT *, (customer_order_number = 1)::INT AS is_new FROM order_model) GROUP BY 1),
data_quality_summary AS (
    SELECT count(invoice) AS curated_rows, count(order_id) AS sale_rows, count(cancellation_id) AS cancellation_rows,
           count(nullif(adjusted, false)) AS adjustment_rows,
           curated_rows - count(description) AS missing_description_rows,
           curated_rows - count(customer_id) AS missing_customer_id_rows,
           count(nullif(quantity > 0, true)) AS non_positive_quantity_rows,
           count(nullif(unit_price > 0, true)) AS non_positive_price_rows, coalesce(sum(sold_amount), 0) AS sale_value,
           coalesce(sum(if(is_cancelled, line_amount, 0)), 0) AS cancellation_value,
           coalesce(sum(if(adjusted, line_amount, 0)), 0) AS adjustment_value,
           coalesce(sum(line_amount), 0) AS net_recorded_value,
           min(invoice_timestamp) AS earliest_timestamp, max(invoice_timestamp) AS latest_timestamp
    FROM measured),
report_sizes(report, sort_position, row_count, sales_total) AS (
    SELECT 'kpi_summary', 1, count(*), sum(gross_sales) FROM kpi_summary
    UNION ALL SELECT 'monthly_sales', 2, count(*), coalesce(sum(gross_sales), 0) FROM monthly_sales
    UNION ALL SELECT 'product_performance', 3, count(*), coalesce(sum(gross_sales), 0) FROM product_performance
    UNION ALL SELECT 'country_performance', 4, count(*), coalesce(sum(gross_sales), 0) FROM country_performance
    UNION ALL SELECT 'customer_monthly', 5, count(DISTINCT order_month), coalesce(sum(order_value), 0) FROM order_model
    UNION ALL SELECT 'data_quality_summary', 6, count(*), sum(sale_value) FROM data_quality_summary)
"""


def with_model_ctes(query: str, lines: str = HISTORY_LINES) -> str:
    """Let a query use the models and reports of ``lines`` by name."""
    return f"WITH lines AS ({lines}), {_MODEL_CTES} SELECT * FROM ({query})"


LINE_MODEL = with_model_ctes("FROM line_model")
ORDER_MODEL = with_model_ctes("FROM order_model")
KPI_SUMMARY = with_model_ctes("FROM kpi_summary")
MONTHLY_SALES = with_model_ctes("FROM monthly_sales")
PRODUCT_PERFORMANCE = with_model_ctes("FROM product_performance")
COUNTRY_PERFORMANCE = with_model_ctes("FROM country_performance")
CUSTOMER_MONTHLY = with_model_ctes("FROM customer_monthly")
DATA_QUALITY_SUMMARY = with_model_ctes("FROM data_quality_summary")

SALES_BY_BUYER_TYPE = with_model_ctes("""
    SELECT country, if(customer_id ISNULL, 'anonymous', customer_order_type) AS buyer_type, count(*) AS sale_rows,
           count(DISTINCT invoice) AS completed_orders, sum(line_amount) AS gross_sales
    FROM sales LEFT JOIN order_model USING (customer_id, invoice) GROUP BY 1, 2""")

REPORT_SIZES_AND_HEADLINES = with_model_ctes(
    """
    SELECT sizes[1] AS kpi_rows, sizes[2] AS monthly_rows, sizes[3] AS product_rows, sizes[4] AS country_rows,
           sizes[5] AS customer_rows, sizes[6] AS quality_rows, gross_sales, net_recorded_value, completed_orders,
           known_customers
    FROM (SELECT *, (SELECT list(row_count ORDER BY sort_position) FROM report_sizes) AS sizes FROM kpi_summary)"""
)

HEADLINE_CARDS = with_model_ctes("""
    SELECT gross_sales, completed_orders, average_order_value, known_customers, cancellation_document_rate_pct
    FROM kpi_summary""")

QUALITY_CARDS = with_model_ctes("""
    SELECT metric, row_count FROM data_quality_summary UNPIVOT (row_count FOR metric IN (
        curated_rows, sale_rows, cancellation_rows, adjustment_rows, missing_customer_id_rows,
        missing_description_rows))""")

MONTHLY_GROSS_SERIES = with_model_ctes("""
    SELECT transaction_month, rank() OVER (ORDER BY transaction_month) AS sort_position, gross_sales
    FROM monthly_sales""")

COUNTRY_SALES_SERIES = with_model_ctes("""
    SELECT country, rank() OVER (ORDER BY -gross_sales, country) AS sort_position, gross_sales
    FROM country_performance""")

TOP_PRODUCTS = with_model_ctes("""
    SELECT stock_code, rank() OVER (ORDER BY -gross_sales, stock_code) AS sort_position, description, gross_sales
    FROM product_performance QUALIFY sort_position <= 10""")

NEW_VS_REPEAT_SERIES = with_model_ctes("""
    SELECT order_month, unnest(['new', 'repeat']) AS customer_order_type,
           unnest([new_customer_sales, repeat_customer_sales]) AS order_sales
    FROM customer_monthly""")

MONTH_COUNTRY_CUBE = with_model_ctes("""
    SELECT if(country ISNULL, if(transaction_month ISNULL, 'total', 'month'),
              if(transaction_month ISNULL, 'country', 'month_country')) AS grain,
           transaction_month, country, gross_sales, cancellation_value, net_recorded_value, completed_orders,
           cancellation_documents, known_customers
    FROM figures WHERE stock_code ISNULL""")

TOP_PRODUCTS_BY_COUNTRY_MONTH = with_model_ctes("""
    SELECT country, transaction_month, stock_code,
           rank() OVER (market ORDER BY -sum(line_amount), stock_code) AS sort_position,
           sum(line_amount) AS gross_sales,
           sum(quantity)::BIGINT AS quantity_sold, count(DISTINCT invoice) AS completed_orders,
           sum(line_amount)::DOUBLE / nullif(sum(sum(line_amount)) OVER market, 0) AS sales_share
    FROM sales GROUP BY 1, 2, 3 WINDOW market AS (PARTITION BY country, transaction_month)
    QUALIFY sort_position <= 10""")

# The star model's customers, without their surrogate keys.
CUSTOMER_DIMENSION = """
    SELECT customer_id, min(invoice_timestamp) AS first_seen, max(invoice_timestamp) AS last_seen,
           last(country ORDER BY invoice_timestamp, country) AS latest_country, count(*) AS fact_rows,
           sum(line_amount) AS net_recorded_value
    FROM curated_transactions WHERE customer_id NOTNULL GROUP BY 1"""
