"""Map emailed wallet settlements to a fixed schema, export them to CSV and load the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from crossfoot.functions.dates import parse_padded_time
from crossfoot.functions.money import parse_amount
from crossfoot.functions.text import is_usable_id
from crossfoot.operators.columns import require_columns
from crossfoot.plans.mail.searches import SETTLEMENT_SUBJECT, filter_by_subject
from crossfoot.sinks.files import create_reader, replace_table
from crossfoot.sources.attachments import union_by_header, decode
from crossfoot.sources.mailbox import extract_accepted_attachments

# Maps each column of the settlement schema to its header in the source files.
COLUMNS = {
    "transaction_id": "Transaction ID",
    "reference": "Reference",
    "transaction_date": "Transaction Date",
    "settlement_date": "Settlement Date",
    "instr_dt": "InstrDt",
    "amount": "Amount",
    "outlet": "Outlet",
    "narration": "Narration",
}
TEXT_SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)


def decode_settlement_attachments(messages: DataFrame) -> DataFrame:
    """Decode the attachments of every settlement message."""
    return decode(
        extract_accepted_attachments(filter_by_subject(messages, SETTLEMENT_SUBJECT))
    )


def extract_settlement_rows(chunks: DataFrame) -> DataFrame:
    """Return the data rows of decoded files in the settlement schema, as unparsed strings."""
    return union_by_header(chunks, COLUMNS)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at ``path`` with the ``COLUMNS`` from ``extract_settlement_rows``."""
    replace_table(df.select(*COLUMNS), path, "csv")


def load_csv(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Parse exported files into typed rows and copy rows with a ``problem`` to quarantine."""
    require_columns(create_reader(spark, "csv").load(path), COLUMNS, path)
    # Disabling enforceSchema validates every file's header, which prevents misaligned columns.
    raw = (
        create_reader(spark, "csv")
        .schema(TEXT_SCHEMA)
        .option("enforceSchema", False)
        .load(path)
    )
    parsed = raw.select(
        *COLUMNS,
        parse_amount("amount").alias("parsed_amount"),
        parse_padded_time("transaction_date").alias("transaction_time"),
        parse_padded_time("settlement_date").cast("date").alias("settlement_day"),
    )
    has_invalid_date = expr(
        "transaction_date IS NOT NULL AND transaction_time IS NULL"
        " OR settlement_date IS NOT NULL AND settlement_day IS NULL"
    )
    validated = parsed.withColumn(
        "problem",
        when(~is_usable_id("transaction_id"), "no_id")
        .when(isnull("parsed_amount"), "bad_amount")
        .when(has_invalid_date, "bad_date"),
    )
    replace_table(
        validated.filter("problem IS NOT NULL").select(*COLUMNS, "problem"), quarantine
    )
    return validated.selectExpr(
        "transaction_id",
        "reference",
        "transaction_time",
        "settlement_day",
        "parsed_amount AS amount",
        "outlet",
        "narration",
        "problem",
    )
