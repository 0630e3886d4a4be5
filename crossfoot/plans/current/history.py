"""SCD Type 2 history of each reference's state, for point-in-time queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit

from crossfoot.plans.breaks.audit import daily_positions
from crossfoot.plans.feeds.normalize import normalize
from crossfoot.sinks.merged_table import MergedTable
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import stage

_STATE = "CASE WHEN is_open THEN 'open' WHEN all_matched THEN 'matched' ELSE 'other' END AS state"


class StatusHistory:
    """History table with a new version per change in a reference's state (open, matched, other).

    A version is valid until the next begins; the current one has a null ``valid_to``. Each load
    looks up only its own references and writes only new or changed versions.
    """

    SCHEMA = """
        reference string, valid_from date, valid_to date, last_seen date, state string,
        version_no int
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, self.SCHEMA, _deduplicate_versions)

    def load(self, feeds: Feeds) -> None:
        """Load complete statements, oldest first, skipping dates up to a reference's last seen."""
        updates = daily_positions(normalize(feeds)).selectExpr(
            "reference",
            "statement_date AS valid_from",
            "statement_date AS last_seen",
            _STATE,
        )
        updates = stage(updates)
        current = self._table.read(among=updates.select("reference")).filter(
            "valid_to IS NULL"
        )
        self._table.merge(_update_versions(current, updates))

    def read(self) -> DataFrame:
        """Return all versions of all references."""
        return self._table.read()

    def as_of(self, day: dt.date) -> DataFrame:
        """Return the version of each reference that was valid on ``day``."""
        is_expired = coalesce(col("valid_to") <= day, lit(False))
        return self.read().filter((col("valid_from") <= day) & ~is_expired)


def _update_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply daily states to the current versions, returning only references with newer dates."""
    reference_window = Window.partitionBy("reference")
    date_window = reference_window.orderBy("valid_from")
    state_changed = ~col("state").eqNullSafe(lag("state").over(date_window))
    return (
        current.unionByName(updates, allowMissingColumns=True)
        .withColumns(
            {
                "known_until": expr("max(IF(version_no > 0, last_seen, NULL))").over(
                    reference_window
                ),
                "seen_until": F.max("last_seen").over(reference_window),
            }
        )
        .filter("NOT seen_until <=> known_until")
        .filter("known_until IS NULL OR version_no > 0 OR valid_from > known_until")
        # Start from the stored version number and increment it on each state change.
        .withColumn("step", coalesce("version_no", state_changed.cast("int")))
        .withColumn("version_no", F.sum("step").over(date_window).cast("int"))
        .groupBy("reference", "version_no", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", lead("valid_from").over(date_window))
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest dates for each version, since updates only ever extend or close it."""
    return versions.groupBy("reference", "valid_from", "state", "version_no").agg(
        F.max("valid_to").alias("valid_to"), F.max("last_seen").alias("last_seen")
    )
