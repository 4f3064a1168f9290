"""Results of the publishing jobs restated in plain DuckDB SQL. Tests compare the two."""

from tillbook.plans.sql import LINES_TO_DATE, with_model_ctes
from tillbook.publishing.audit import RULES
from tillbook.publishing.row_checks import ROW_CHECKS

_TABLE_NAMES = """['tblKpiSummary', 'tblMonthlySales', 'tblProductPerformance', 'tblCountryPerformance',
                   'tblCustomerMonthly', 'tblDataQualitySummary']"""

# On right reports, both sides of each rule equal one of four totals of the lines.
RULE_OUTCOMES = with_model_ctes(f"""
    WITH totals AS (
        SELECT count(*)::DECIMAL(38, 3) AS size, coalesce(sum(sold_amount), 0) AS gross,
               coalesce(sum(line_amount), 0) AS net,
               (SELECT count(*) FROM order_model)::DECIMAL(38, 3) AS known_orders
        FROM measured),
    sides AS (
        SELECT unnest(range(1, 12))::INT AS rule_no,
               unnest([size, net, size, gross, net, gross, net, gross, net, gross, known_orders]) AS side
        FROM totals)
    SELECT rule_no, {[rule.name for rule in RULES]}[rule_no] AS rule_name, side AS actual, side AS expected,
           true AS passed
    FROM sides""")

# On right reports, every row passes every check.
_CHECKS = ", ".join(
    repr((report, check)) for report, checks in ROW_CHECKS.items() for check in checks
)
ROW_CHECK_OUTCOMES = with_model_ctes(
    f"""
    SELECT report, check_name, row_count AS checked_rows, 0::BIGINT AS failed_rows, NULL::TEXT AS first_failed_key
    FROM (VALUES {_CHECKS}) checks(report, check_name) JOIN report_sizes USING (report) WHERE row_count > 0"""
)

PUBLICATION_SUMMARY = with_model_ctes(f"""
    SELECT report, sort_position, {_TABLE_NAMES}[sort_position] AS table_name, row_count, sales_total
    FROM report_sizes""")

REPORT_CATALOG = with_model_ctes(f"""
    SELECT report, sort_position,
           ['KPI Summary', 'Monthly Sales', 'Products', 'Countries', 'Customers Monthly', 'Data Quality'][sort_position]
               AS title,
           {_TABLE_NAMES}[sort_position] AS table_name, row_count, [13, 7, 9, 8, 7, 14][sort_position] AS column_count,
           'A1:' || chr(64 + column_count) || (row_count + 1) AS cell_range
    FROM report_sizes""")

PUBLISHED_PRODUCTS = with_model_ctes("FROM product_performance")

_PUBLISHED_AMOUNTS = """
    SELECT 'monthly_sales' AS report, transaction_month::TEXT AS row_key, gross_sales, net_recorded_value
    FROM monthly_sales
    UNION ALL SELECT 'product_performance', stock_code, gross_sales, net_recorded_value FROM product_performance
    UNION ALL SELECT 'country_performance', country, gross_sales, net_recorded_value FROM country_performance"""

PUBLICATION_DIFF = f"""
    SELECT report, row_key, if(was.gross_sales ISNULL, 'added', 'changed') AS change_type,
           was.gross_sales AS old_gross_sales, now.gross_sales AS new_gross_sales,
           was.net_recorded_value AS old_net_value, now.net_recorded_value AS new_net_value
    FROM ({with_model_ctes(_PUBLISHED_AMOUNTS, LINES_TO_DATE)}) now
    LEFT JOIN ({with_model_ctes(_PUBLISHED_AMOUNTS)}) was USING (report, row_key)
    WHERE old_gross_sales IS DISTINCT FROM new_gross_sales OR old_net_value IS DISTINCT FROM new_net_value"""

RENDERED_CELLS = with_model_ctes(
    r"""
    WITH keyed AS (
        SELECT 'kpi_summary' AS report, 'all' AS row_key, * FROM kpi_summary
        UNION ALL BY NAME SELECT 'monthly_sales' AS report, transaction_month::TEXT AS row_key, * FROM monthly_sales
        UNION ALL BY NAME SELECT 'product_performance' AS report, stock_code AS row_key, * FROM product_performance
        UNION ALL BY NAME SELECT 'country_performance' AS report, country AS row_key, * FROM country_performance
        UNION ALL BY NAME SELECT 'customer_monthly' AS report, order_month::TEXT AS row_key, * FROM customer_monthly
        UNION ALL BY NAME SELECT 'data_quality_summary' AS report, 'all' AS row_key, * FROM data_quality_summary),
    exact AS (
        SELECT * REPLACE (printf('%.3f', average_order_value + 0) AS average_order_value,
                          printf('%.2f', cancellation_document_rate_pct) AS cancellation_document_rate_pct)
        FROM keyed),
    cells AS (
        FROM (SELECT report, row_key, COLUMNS('_(sales|value|month|date|timestamp|pct)$')::TEXT FROM exact)
        UNPIVOT INCLUDE NULLS (plain FOR column_name IN (COLUMNS(* EXCLUDE (report, row_key)))))
    SELECT report, row_key, column_name,
           CASE regexp_extract(column_name, '[a-z]+$')
               WHEN 'pct' THEN '0.00' WHEN 'timestamp' THEN 'yyyy-mm-dd hh:mm:ss'
               WHEN 'month' THEN 'yyyy-mm-dd' WHEN 'date' THEN 'yyyy-mm-dd' ELSE '#,##0.000' END AS display_format,
           if(display_format = '#,##0.000',
              regexp_extract(plain, '^-?') || format('{:,}', regexp_extract(plain, '\d+')::HUGEINT) || plain[-4:],
              plain[:19]) AS display_text
    FROM cells
    WHERE plain NOTNULL OR (report, column_name) IN (
        ('kpi_summary', 'average_order_value'), ('kpi_summary', 'cancellation_document_rate_pct'),
        ('kpi_summary', 'first_transaction_date'), ('kpi_summary', 'last_transaction_date'),
        ('country_performance', 'average_order_value'),
        ('data_quality_summary', 'earliest_timestamp'), ('data_quality_summary', 'latest_timestamp'))"""
)
