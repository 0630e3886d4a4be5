import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crossfoot.functions import dates, money, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that applies a column function to strings, with ANSI mode on and off."""

    def apply(function, values):
        df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
        return dict(df.repartition(1).select("text", function("text")).collect())

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield apply
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parses_valid_amounts(evaluate):
    cases = {
        None: "0",
        "": "0",
        "-60.00": "-60",
        "1e3": "1000",
        "1E+003": "1000",
        "+0012.50": "12.5",
        "  12.50 ": "12.5",
        ".5": "0.5",
        "5.": "5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.0000499999999999999999999999999999999999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
        "0e99": "0",
        "7e-999999999999": "0",
    }
    assert evaluate(money.parse_amount, list(cases)) == {
        k: Decimal(v) for k, v in cases.items()
    }


def test_malformed_amounts_parse_to_null(evaluate):
    cases = [
        " ",
        "1,200.50",
        "12-",
        "(5.00)",
        "tbc",
        "NaN",
        "Infinity",
        "1e14",
        "-100000000000000",
    ]
    cases += [
        "12\n",
        "\t12",
        "1 2",
        "٣",
        "1e",
        ".",
        "--1",
        "0x10",
        "1_000",
        "1d",
        "1e999999999999",
    ]
    assert evaluate(money.parse_amount, cases) == dict.fromkeys(cases)


def test_parses_iso_dates(evaluate):
    valid = {"2024-02-29": dt.date(2024, 2, 29), "2024-2-1": dt.date(2024, 2, 1)}
    invalid = ["", None, "2023-02-29", "0000-01-01", "2024-02", "24-02-01"]
    invalid += ["2024-02-01 ", "2024-02-01\n"]
    assert evaluate(dates.parse_iso_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parses_timestamps(evaluate):
    valid = {
        "2024-2-1 9:5:0": dt.datetime(2024, 2, 1, 9, 5),
        "2011-12-30 12:00:00": dt.datetime(2011, 12, 30, 12),
    }
    invalid = [
        "2024-02-01",
        "2024-02-01 24:00:00",
        "2024-02-01 23:59:60",
        "2024-02-01T10:00:00",
    ]
    assert evaluate(dates.parse_iso_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )

    padded_cases = {
        "2024-02-01": dt.datetime(2024, 2, 1),
        "2024-2-1": None,
        "45323": None,
    }
    assert evaluate(dates.parse_padded_time, list(padded_cases)) == padded_cases


def test_parses_day_first_dates_with_century_pivot(evaluate):
    cases = {
        "1/2/24": "01-02-2024",
        "31/12/68": "31-12-2068",
        "01/01/69": "01-01-1969",
        "29/02/96": "29-02-1996",
        "29/02/00": "29-02-2000",
        "30/12/11": "30-12-2011",
        "29/02/69": None,
        "01/02/2024": None,
        "1/2/4": None,
        "": None,
    }
    parsed = evaluate(dates.parse_day_first_date, list(cases))
    assert {raw: date and f"{date:%d-%m-%Y}" for raw, date in parsed.items()} == cases


def test_formats_report_dates(evaluate):
    cases = {"2011-12-30": "30-12-2011", "0001-02-03": "03-02-0001", None: None}
    assert (
        evaluate(
            lambda column: dates.format_report_date(f"DATE({column})"), list(cases)
        )
        == cases
    )


def test_detects_blanks_and_usable_ids(evaluate):
    assert evaluate(text.is_blank, [None, "", " "]) == {
        None: True,
        "": True,
        " ": False,
    }
    id_cases = {None: False, "": False, "000": False, "010": True, " ": True}
    assert evaluate(text.is_usable_id, list(id_cases)) == id_cases


def test_first_non_blank_falls_back_to_last_value_unchanged(spark):
    cases = {("", "Y", "N"): "Y", ("", None, None): None, (None, None, ""): ""}
    columns = (
        text.first_non_blank(*(lit(v).cast("string") for v in case)) for case in cases
    )
    assert list(spark.range(1).select(*columns).first()) == list(cases.values())


def test_sql_string_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "", "\n", "%_"]
    assert (
        spark.sql(f"SELECT array({text.to_sql_literals(values)})").first()[0] == values
    )
