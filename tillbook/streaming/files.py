"""Incrementally update data quality totals as files arrive in a bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.incremental.totals import QUALITY_TOTALS
from tillbook.plans.models import analytics_transactions
from tillbook.sources import intake
from tillbook.sources.objects import spread
from tillbook.storage.versions import Change, Version


def take_in_files(change: Change, files: DataFrame) -> None:
    """Validate incoming files, record rejected files with reasons, and merge accepted files into the totals."""
    QUALITY_TOTALS.merge(
        change, analytics_transactions(intake.admit_files(change, spread(files)))
    )


def get_ingestion_status(version: Version) -> DataFrame:
    """Return one row with cumulative accepted and rejected file counts and the totals for accepted files."""
    return QUALITY_TOTALS.read(version).select(
        version.read(intake.LOADED).agg(F.count("*")).scalar().alias("accepted_files"),
        version.read(intake.SET_ASIDE)
        .agg(F.count("*"))
        .scalar()
        .alias("rejected_files"),
        "curated_rows",
        "sale_rows",
        "cancellation_rows",
        "adjustment_rows",
        "missing_customer_id_rows",
        "net_recorded_value",
    )
