"""DuckDB reference queries used in tests to verify the exact Spark analyses. Not optimized for scale."""

from tillbook.plans.sql import DELIVERED_LINES, HISTORY_LINES, with_model_ctes

DAILY_SALES_TREND = with_model_ctes(
    """
    WITH days AS (
        SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS today
        FROM line_model)
    SELECT today AS transaction_date, sum(if(transaction_date = today, sold_amount, 0)) AS gross_sales,
           sum(if(transaction_date = today, line_amount, 0)) AS net_recorded_value,
           count(DISTINCT if(transaction_date = today, order_id, NULL)) AS completed_orders,
           sum(if(transaction_date > today - 7, sold_amount, 0)) AS gross_sales_7d,
           count(DISTINCT buyer) AS active_customers_30d
    FROM days LEFT JOIN measured ON transaction_date BETWEEN today - 29 AND today GROUP BY today"""
)

MONTHLY_GROWTH = with_model_ctes(
    """
    WITH months AS (SELECT country, transaction_month AS first_day, sum(line_amount) AS gross FROM sales GROUP BY 1, 2)
    SELECT this.country, this.first_day AS transaction_month, this.gross AS gross_sales,
           month_ago.gross AS previous_month_sales, year_ago.gross AS previous_year_sales,
           (this.gross - month_ago.gross)::DOUBLE / nullif(month_ago.gross, 0) AS month_growth,
           (this.gross - year_ago.gross)::DOUBLE / nullif(year_ago.gross, 0) AS year_growth,
           sum(this.gross) OVER (PARTITION BY this.country, year(this.first_day) ORDER BY this.first_day)
               AS year_to_date_sales
    FROM months this
    LEFT JOIN months month_ago
        ON month_ago.country = this.country AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
    LEFT JOIN months year_ago
        ON year_ago.country = this.country AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR"""
)

# Spark divides to six decimal places, then rounds to three. Integer arithmetic in millionths reproduces this.
SALES_VARIANCE_BRIDGE = with_model_ctes("""
    WITH now AS (
        SELECT stock_code, transaction_month, sum(quantity) AS units, sum(line_amount) AS worth
        FROM sales GROUP BY 1, 2),
    was AS (SELECT * REPLACE ((transaction_month + INTERVAL 1 MONTH)::DATE AS transaction_month) FROM now),
    products AS (
        SELECT transaction_month, was.worth AS earlier, now.worth AS later,
               (was.worth * 1000000)::HUGEINT * (now.units - was.units) AS moved,
               (2 * abs(moved) + was.units) // (2 * was.units) AS millionths,
               (sign(moved) * ((millionths + 500) // 1000))::DECIMAL(35, 0) * 0.001 AS by_volume
        FROM now FULL JOIN was USING (stock_code, transaction_month))
    SELECT transaction_month, coalesce(sum(earlier), 0) AS previous_sales, coalesce(sum(by_volume), 0) AS volume_effect,
           coalesce(sum(later - earlier - by_volume), 0) AS price_effect,
           sum(if(earlier ISNULL, later, 0)) AS gained_product_sales,
           sum(if(later ISNULL, earlier, 0)) AS lost_product_sales,
           sum(later) AS gross_sales, count(later) AS products_sold
    FROM products GROUP BY 1 HAVING products_sold > 0""")

KPIS_BY_DELIVERY_DATE = with_model_ctes(
    """
    SELECT delivery_date, count(*) AS curated_rows, sum(sold_amount) AS gross_sales,
           sum(line_amount) AS net_recorded_value,
           count(DISTINCT order_id) AS completed_orders, count(DISTINCT cancellation_id) AS cancellation_documents,
           count(DISTINCT buyer) AS known_customers
    FROM (SELECT DISTINCT delivered_at::DATE AS delivery_date FROM batch_lines)
    JOIN measured ON delivered_at ISNULL OR delivered_at::DATE <= delivery_date GROUP BY 1""",
    f"{HISTORY_LINES} UNION ALL BY NAME {DELIVERED_LINES}",
)

CUSTOMER_PROFILES = with_model_ctes("""
    SELECT customer_id, ((SELECT max(transaction_date) FROM line_model) - max(transaction_date))::INT AS recency_days,
           count(DISTINCT invoice) AS completed_orders, sum(line_amount) AS gross_sales
    FROM sales WHERE buyer NOTNULL GROUP BY 1""")

CUSTOMER_RFM_SCORES = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY completed_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY gross_sales) - 1) // count(*) OVER ())::INT AS monetary_score
    FROM ({CUSTOMER_PROFILES})"""

COHORT_RETENTION = with_model_ctes("""
    WITH cohorts AS (
        SELECT customer_id, order_month AS cohort_month, count(*) OVER (PARTITION BY order_month) AS cohort_customers
        FROM order_model WHERE customer_order_type = 'new')
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_customers,
           count(DISTINCT customer_id) AS active_customers, count(*) AS completed_orders,
           sum(order_value) AS order_sales,
           active_customers / cohort_customers AS retention
    FROM order_model JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3""")

CUSTOMER_LIFECYCLE = with_model_ctes("""
    WITH months AS (
        SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS this_month
        FROM order_model),
    states AS (
        SELECT this_month, bool_or(order_month = this_month) AS active, bool_or(order_month < this_month) AS known,
               bool_or(order_month = this_month - INTERVAL 1 MONTH) AS recent
        FROM months JOIN order_model ON order_month <= this_month GROUP BY this_month, customer_id)
    SELECT this_month AS order_month, count_if(active)::BIGINT AS active_customers,
           count_if(NOT known)::BIGINT AS new_customers, count_if(active AND recent)::BIGINT AS retained_customers,
           count_if(active AND known AND NOT recent)::BIGINT AS returned_customers,
           count_if(recent AND NOT active)::BIGINT AS lapsed_customers
    FROM states GROUP BY 1""")

REPEAT_ORDER_GAPS = with_model_ctes(
    """
    WITH visits AS (
        SELECT customer_id, list_sort(list(DISTINCT order_timestamp::DATE)) AS days FROM order_model GROUP BY 1),
    spaced AS (
        SELECT *, [(days[i + 1] - days[i])::INT FOR i IN range(1, len(days))] AS gaps FROM visits WHERE len(days) > 1)
    SELECT customer_id, len(days) AS order_days, gaps[1] AS first_gap_days, list_max(gaps) AS longest_gap_days,
           list_median(gaps) AS median_gap_days,
           (today - days[-1])::INT AS days_since_last, days_since_last > longest_gap_days AS overdue
    FROM (SELECT *, (SELECT max(transaction_date) FROM line_model) AS today FROM spaced)"""
)

CUSTOMER_CONCENTRATION = with_model_ctes("""
    WITH accounts AS (
        SELECT transaction_month, customer_id, sum(line_amount) AS worth,
               rank() OVER (in_month ORDER BY -worth, customer_id) AS place,
               worth::DOUBLE / sum(worth) OVER in_month AS part
        FROM sales WHERE buyer NOTNULL GROUP BY 1, 2 HAVING worth > 0
        WINDOW in_month AS (PARTITION BY transaction_month))
    SELECT transaction_month, count(*) AS customers, sum(worth) AS customer_sales,
           1 / sum(part * part) AS effective_customers, arg_min(customer_id, place) AS largest_customer_id,
           max(part) AS largest_share, sum(if(place <= 10, part, 0)) AS leaders_share
    FROM accounts GROUP BY 1""")

MATCHED_CANCELLATIONS = with_model_ctes(
    """
    WITH moments AS (
        SELECT buyer, stock_code AS sold_code, invoice_timestamp AS sale_timestamp, max(invoice) AS sale_invoice
        FROM sales GROUP BY 1, 2, 3)
    SELECT invoice, stock_code, customer_id, invoice_timestamp, quantity, line_amount, sale_invoice, sale_timestamp,
           (invoice_timestamp::DATE - sale_timestamp::DATE)::INT AS days_after
    FROM (FROM lines WHERE is_cancelled)
    ASOF LEFT JOIN moments ON customer_id = buyer AND stock_code = sold_code AND invoice_timestamp >= sale_timestamp"""
)

RETURNS_BY_SALE_MONTH = f"""
    WITH returned AS (
        SELECT date_trunc('month', coalesce(sale_timestamp, invoice_timestamp))::DATE AS sale_month,
               sum(if(days_after ISNULL, 0, abs(line_amount))) AS traced,
               sum(if(date_diff('month', sale_timestamp, invoice_timestamp) > 0, abs(line_amount), 0)) AS later,
               sum(if(days_after ISNULL, abs(line_amount), 0)) AS untraced
        FROM ({MATCHED_CANCELLATIONS}) GROUP BY 1),
    sold(sale_month, gross) AS ({with_model_ctes("SELECT transaction_month, sum(line_amount) FROM sales GROUP BY 1")})
    SELECT sale_month, coalesce(gross, 0) AS gross_sales, coalesce(traced, 0) AS returned_value,
           coalesce(later, 0) AS returned_later, coalesce(untraced, 0) AS untraced_value,
           returned_value::DOUBLE / nullif(gross, 0) AS return_rate
    FROM sold FULL JOIN returned USING (sale_month)"""

PRODUCT_ABC_CLASSES = with_model_ctes("""
    WITH ranked AS (
        SELECT stock_code, gross_sales, rank() OVER best_first AS sort_position,
               sum(gross_sales) OVER best_first AS cumulative_sales, sum(gross_sales) OVER () AS total
        FROM product_performance WHERE gross_sales > 0 WINDOW best_first AS (ORDER BY -gross_sales, stock_code))
    SELECT * EXCLUDE (total), cumulative_sales::DOUBLE / total AS cumulative_share,
           if(20 * (cumulative_sales - gross_sales) >= 19 * total, 'C',
              if(5 * (cumulative_sales - gross_sales) >= 4 * total, 'B', 'A')) AS abc_class
    FROM ranked""")

DESCRIPTION_HISTORY = """
    WITH changes AS (
        SELECT stock_code, invoice_timestamp AS valid_from, max(description) AS shown
        FROM curated_transactions WHERE description NOTNULL GROUP BY 1, 2
        QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY stock_code ORDER BY valid_from))
    SELECT stock_code, rank() OVER in_time AS period_number, shown AS description, valid_from,
           lead(valid_from) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY stock_code ORDER BY valid_from)"""

LINKED_STOCK_CODES = with_model_ctes("""
    WITH RECURSIVE named AS (SELECT DISTINCT stock_code, trim(description, ' ') AS label FROM sales WHERE label <> ''),
    links AS (
        SELECT DISTINCT one.stock_code AS here, two.stock_code AS there FROM named one JOIN named two USING (label)),
    reach(stock_code, reached) AS (
        SELECT DISTINCT stock_code, stock_code FROM sales
        UNION SELECT stock_code, there FROM reach JOIN links ON reached = here)
    SELECT stock_code, group_code, count(*) OVER kin AS group_size, sum(gross_sales) OVER kin AS group_gross_sales
    FROM (SELECT stock_code, min(reached) AS group_code FROM reach GROUP BY 1)
    JOIN product_performance USING (stock_code)
    WINDOW kin AS (PARTITION BY group_code)""")

PRODUCTS_BOUGHT_TOGETHER = with_model_ctes("""
    WITH held AS (
        SELECT invoice, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets FROM sales GROUP BY 1, 2)
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_orders, a.baskets AS orders_a,
           b.baskets AS orders_b, pair_orders / orders_a AS confidence_a_to_b,
           pair_orders / orders_b AS confidence_b_to_a,
           pair_orders * (SELECT count(DISTINCT invoice) FROM held) / (orders_a * orders_b) AS lift
    FROM held a JOIN held b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 10""")

FREQUENT_PRODUCT_SETS = with_model_ctes(
    """
    WITH held AS (
        SELECT DISTINCT invoice, stock_code, (SELECT count(DISTINCT invoice) FROM sales) AS baskets FROM sales),
    ones AS (
        SELECT invoice, baskets, [stock_code] AS codes, greatest(20, baskets / 500) AS needed FROM held
        QUALIFY count(*) OVER (PARTITION BY codes) >= needed),
    twos AS (
        SELECT a.* REPLACE (a.codes || b.codes AS codes)
        FROM ones a JOIN ones b ON a.invoice = b.invoice AND a.codes < b.codes
        QUALIFY count(*) OVER (PARTITION BY a.codes, b.codes) >= a.needed),
    threes AS (
        SELECT a.* REPLACE (a.codes || b.codes[2:] AS codes)
        FROM twos a JOIN twos b ON a.invoice = b.invoice AND a.codes[2:] = b.codes[:1]
        QUALIFY count(*) OVER (PARTITION BY a.codes, b.codes) >= a.needed),
    fours AS (
        SELECT a.* REPLACE (a.codes || b.codes[3:] AS codes)
        FROM threes a JOIN threes b ON a.invoice = b.invoice AND a.codes[2:] = b.codes[:2]
        QUALIFY count(*) OVER (PARTITION BY a.codes, b.codes) >= a.needed)
    SELECT codes AS stock_codes, len(codes)::INT AS set_size, count(*) AS basket_count, count(*) / baskets AS support
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY codes, baskets"""
)

# Exact baselines for validating the approximate analyses.
_REACH = "sum(line_amount) AS gross_sales, count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers"

PRODUCT_REACH = with_model_ctes(f"SELECT stock_code, {_REACH} FROM sales GROUP BY 1")

PERIOD_REACH = with_model_ctes(f"""
    SELECT period_label, {_REACH}
    FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'),
                            year(transaction_date) || '-Q' || quarter(transaction_date),
                            year(transaction_date)::TEXT, 'all']) AS period_label
          FROM sales)
    GROUP BY 1""")

ORDER_VALUES = with_model_ctes(
    "SELECT country, sum(line_amount) AS order_value FROM sales GROUP BY country, invoice"
)

SALE_ROWS_BY_PRODUCT = with_model_ctes(
    "SELECT stock_code, count(*) AS sale_rows FROM sales GROUP BY 1"
)
