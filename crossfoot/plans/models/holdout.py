"""Time-based split of statements into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

HOLDOUT_DAYS = 14


def with_days_ago(df: DataFrame) -> DataFrame:
    """Add ``days_ago``, relative to the latest statement date. Eagerly scans ``df`` once."""
    (latest_date,) = df.agg(F.max("statement_date")).first()
    return df.withColumn("days_ago", datediff(lit(latest_date), "statement_date"))
