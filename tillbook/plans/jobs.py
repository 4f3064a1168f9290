"""Jobs that build the models, reports and dashboard datasets from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import dashboard, models, reports, star
from tillbook.sources import tables
from tillbook.storage.workspace import resolve_output_folder

SALES_BY_BUYER_TYPE = """
    WITH sold AS (
        SELECT country, customer_id, invoice, count(*) AS sale_rows, sum(line_amount) AS amount
        FROM analytics_transactions
        WHERE row_class = 'sale'
        GROUP BY country, customer_id, invoice
    )
    SELECT country,
           coalesce(customer_order_type, 'anonymous') AS buyer_type,
           sum(sale_rows) AS sale_rows,
           count(DISTINCT invoice) AS completed_orders,
           CAST(sum(amount) AS DECIMAL(38, 3)) AS gross_sales
    FROM sold LEFT JOIN customer_orders USING (customer_id, invoice)
    GROUP BY country, buyer_type
"""


def analytics_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line model: every line in the history table with its date, month and row class."""
    return tables.read_history(spark, data_dir)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order model: each identified customer's orders, numbered and labelled new or repeat."""
    return models.customer_orders(tables.read_history(spark, data_dir))


def adhoc_sql_on_models(
    spark: SparkSession, data_dir: str, question: str = SALES_BY_BUYER_TYPE
) -> DataFrame:
    """Run a SQL query against the lines and both models. Defaults to new, repeat and anonymous sales by country."""
    return models.query_models(
        tables.read_table(spark, data_dir, tables.HISTORY), question
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI summary report."""
    return reports.kpi_summary(tables.read_history(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales report."""
    return reports.monthly_sales(tables.read_history(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product performance report."""
    return reports.product_performance(tables.read_history(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country performance report."""
    return reports.country_performance(tables.read_history(spark, data_dir))


def customer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly customer report."""
    return reports.customer_monthly(
        models.known_orders(tables.read_history(spark, data_dir))
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data-quality report."""
    return reports.data_quality_summary(tables.read_history(spark, data_dir))


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history table, run all six reports and return their row counts with the headline KPIs."""
    return reports.report_overview(
        reports.run_all_reports(tables.read_table(spark, data_dir, tables.HISTORY))
    )


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the five KPI cards on the overview page."""
    return dashboard.headline_cards(kpi_summary(spark, data_dir))


def quality_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the six cards on the data-quality page."""
    return dashboard.quality_cards(data_quality_summary(spark, data_dir))


def monthly_gross_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series for the monthly gross sales chart."""
    monthly_totals = dashboard.gross_sales_by(
        tables.read_history(spark, data_dir), "transaction_month"
    )
    return dashboard.monthly_gross_series(monthly_totals)


def country_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked series for the sales by country chart."""
    return dashboard.country_sales_series(
        dashboard.gross_sales_by(tables.read_history(spark, data_dir), "country")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by gross sales."""
    return dashboard.top_products(product_performance(spark, data_dir))


def new_vs_repeat_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series for the new vs. repeat sales chart."""
    return dashboard.new_vs_repeat_series(customer_monthly(spark, data_dir))


def month_country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales measures by month and country, with subtotals and a grand total."""
    return dashboard.month_country_cube(tables.read_history(spark, data_dir))


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by gross sales for each country and month."""
    return dashboard.top_products_by_country_month(tables.read_history(spark, data_dir))


def build_star_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the star schema and return its customers with their fact table totals."""
    output_dir = resolve_output_folder(spark, destination, "star")
    return star.customer_totals(
        star.build_star_model(tables.read_history(spark, data_dir), output_dir)
    )
