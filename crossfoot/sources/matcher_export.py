"""Convert statements exported by the upstream matcher to the feed schemas that the jobs read.

Exported tables have no statement date column and use mostly uppercase headers. They are stored at
``<export>/<table>/statement_date=<date>``. Source names may be supplied as a plain mapping.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crossfoot.errors import MissingColumnError
from crossfoot.operators.columns import rename_columns, union_all
from crossfoot.sinks.files import read_grouped_by_schema
from crossfoot.sources.feeds import FEEDS, Feeds, FeedSpec

# Exported table name for each feed.
TABLE_NAMES = {
    "ledger": "SAP_GL",
    "loyalty": "ALP_TRANSACTION_DETAILS",
    "partner": "CAPILLARY_TRANSACTION_REPORT",
}
# Column mapping for exported headers that are not simply the uppercased feed column name.
HEADERS = {
    "SOURCE": "source_id",
    "Date": "bill_date",
    "CAPILLARY_TRANSACTION_REPORT Level_1_Status": "partner_level_1_status",
    "ALP_TRANSACTION_DETAILS Level_1_Status": "loyalty_level_1_status",
    "p_xblnr": "p_xblnr",
    "p_transactionid": "p_transactionid",
    "p_transactiondate": "p_transactiondate",
    "Code": "code",
    "StatusCode": "statuscode",
    "PaymentCode": "paymentcode",
}


def exported_header(column: str) -> str:
    """Return the header that the matcher's export uses for a feed column."""
    return next(
        (header for header, name in HEADERS.items() if name == column), column.upper()
    )


def as_feeds(statement_date: dt.date, export: Mapping[str, DataFrame]) -> Feeds:
    """Add ``statement_date`` to the three exported tables and rename only their known columns."""
    date_col = lit(statement_date).alias("statement_date")
    tables = {name: export[TABLE_NAMES[name]].select(date_col, "*") for name in FEEDS}
    return {name: _as_feed(df, FEEDS[name]) for name, df in tables.items()}


def read_export(spark: SparkSession, export_dir: str) -> Feeds:
    """Read all date partitions of an export, treating missing partitions and tables as empty.

    The columns required by the report must be present in every partition, not just in some.
    """
    feeds = {}
    for name, spec in FEEDS.items():
        schema_groups = read_grouped_by_schema(
            spark, f"{export_dir}/{TABLE_NAMES[name]}"
        )
        feed_dfs = [_as_feed(df, spec) for df in schema_groups]
        missing = [
            col
            for col in spec.reported
            if any(col not in df.columns for df in feed_dfs)
        ]
        if missing:
            headers = ", ".join(map(exported_header, missing))
            raise MissingColumnError(
                f"{TABLE_NAMES[name]} lacks required column(s): {headers}"
            )
        feeds[name] = union_all(feed_dfs or [spark.createDataFrame([], spec.schema)])
    return feeds


def _as_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    candidates = {header: HEADERS.get(header, header.lower()) for header in df.columns}
    renames = {old: new for old, new in candidates.items() if new in spec.text_columns}
    return rename_columns(df, renames)


def as_source_names(spark: SparkSession, names: Mapping[str, str | None]) -> DataFrame:
    """Build the ``source_names`` lookup table from a mapping of source ID to name."""
    return spark.createDataFrame(
        list(names.items()), "source_id string, source_name string"
    )
