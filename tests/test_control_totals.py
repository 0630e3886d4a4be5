"""Test that duplicates are counted without shuffling full rows. All test data is synthetic."""

import itertools

from pyspark.sql.functions import broadcast

from crossfoot.plans.feeds.quality import compute_control_totals
from crossfoot.plans.feeds.queries import feed_file_control_totals
from crossfoot.sizing import with_settings
from crossfoot.sources.feeds import read_feeds
from tests.support.feeds import ledger
from tests.support.tables import assert_matches_sql, to_row_multiset


def measure_shuffle_bytes(df):
    def sum_exchange_bytes(node):
        node_bytes = (
            node.longMetric("dataSize").value() if node.nodeName() == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    with with_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return sum_exchange_bytes(df._jdf.queryExecution().executedPlan())


def test_shuffle_size_is_independent_of_row_width(spark, tables):
    def measure_shuffle_for_text(text):
        folder = tables(ledger=[ledger(f"R{i}", item_text=text) for i in range(30)])
        return measure_shuffle_bytes(feed_file_control_totals(spark, folder))

    assert measure_shuffle_for_text("x" * 2_000) == measure_shuffle_for_text("x") > 0


def test_duplicate_detection_distinguishes_nulls_blanks_and_separators(spark, tables):
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "aa",
        ",",
        ":",
        "0:",
        "1:a",
        "a,",
        ",a",
        "a,1:a",
        "\0",
        "é",
    ]
    pairs = itertools.product(texts, repeat=2)
    rows = [ledger(outlet_code=left, item_text=right) for left, right in pairs]
    null_row = {
        name: value if name == "statement_date" else None
        for name, value in ledger().items()
    }
    rows_without_file_name = [
        null_row,
        null_row,
        null_row | {"feed_file_name": ""},
        *[null_row | {"amount": "1,2"}] * 2,
    ]
    folder = tables(ledger=[*rows, *rows[:7], *rows_without_file_name])
    totals = feed_file_control_totals(spark, folder).toArrow()
    assert to_row_multiset(totals, "feed_file_name", "repeat_count") == {
        ("f.csv", 7): 1,
        ("", 2): 1,
    }
    assert_matches_sql(totals, "feed_file_control_totals", folder)


def test_duplicate_detection_includes_extra_columns_of_any_name_or_type(spark, tables):
    # The second column is deliberately invalid UTF-8: its values differ in bytes but print the same.
    extra_columns_df = spark.range(5).selectExpr(
        "IF(id = 0, 'x', 'y') AS `a.b`",
        "STRING(IF(id = 1, X'FE', X'FF')) AS `a.b`",
        "timestamp_micros(IF(id = 2, 1, 2)) AS identity",
    )
    raw_df = read_feeds(spark, tables(ledger=[ledger()]), "ledger")["ledger"]
    totals_df = compute_control_totals(
        {"ledger": raw_df.crossJoin(broadcast(extra_columns_df))}
    )
    assert to_row_multiset(totals_df, "row_count", "repeat_count", "debit") == {
        (5, 1, 50): 1
    }


def test_empty_feeds_have_no_totals(spark, tables):
    assert feed_file_control_totals(spark, tables()).isEmpty()
