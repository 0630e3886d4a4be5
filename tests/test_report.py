"""Test reconciliation against a hand-calculated example and check the written report."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crossfoot.cli import main
from crossfoot.errors import InvalidRowError, MissingColumnError, UnwritableOutputError
from crossfoot.plans.feeds.queries import normalize_feeds, quarantine_feed_rows
from crossfoot.plans.report import bundle, queries
from crossfoot.plans.report.bundle import Report
from crossfoot.plans.report.details import build_detail_table
from crossfoot.plans.report.summary import build_classic_summary
from crossfoot.sources import matcher_export
from crossfoot.sources.feeds import read_feeds, read_source_names
from tests.support.feeds import BASE_DATE, date_at_offset, ledger, loyalty, partner
from tests.support.tables import assert_matches_sql, assert_same_rows, to_row_multiset
from tests.support.worked import WORKED_EXAMPLE, M, U

_ = None
ALP = "ALP_TRANSACTION_DETAILS"
CAP = "CAPILLARY_TRANSACTION_REPORT"
ALL_SYSTEMS = "SAP, ALP and CAPILLARY"
# Reference, document, carry-forward flag, status, three counts, three amounts, two differences, responsible systems.
WORKED_SUMMARY = [
    ("", _, "N", M, _, 1, _, _, 3, _, 3, 0, ""),
    ("R01", "901", "N", M, 2, 1, 1, 100, 100, 100, 0, 0, ""),
    ("R09", "909", "N", M, 1, 1, 1, 20, 30, 30, 10, 10, ""),
    ("R10", "910", "N", M, 1, 1, 1, 30, 30, 10, 0, 20, ""),
    ("R10", "920", "N", M, 1, 1, 1, 30, 30, 20, 0, 10, ""),
    ("R11", _, "N", M, 1, 1, _, 11, 11, _, 0, 11, ""),
    ("R12", "912", _, "PENDING", _, _, 0, _, _, 0, 0, 0, _),
    ("", "900", "Y", U, 1, 1, 1, 4, 0, 9, 4, 5, "SAP"),
    ("R02", "902", "Y", U, 1, 1, 1, 55, 52, 50, 3, 5, ALL_SYSTEMS),
    ("R03", "903", "Y", U, 1, _, 1, 30, _, 30, 30, 0, CAP),
    ("R04", "904", "Y", U, _, 1, 1, _, 40, 40, 40, 40, ALP),
    ("R05", _, "Y", U, 1, 1, _, 25, 25, _, 0, 25, "SAP"),
    ("R06", "906", "Y", U, _, _, 1, _, _, -60, 0, 60, f"{ALP} & {CAP}"),
    ("R07", _, "Y", U, 1, _, _, 70, _, _, 70, 70, f"{CAP} & SAP"),
    ("R08", _, "Y", U, _, 1, _, _, 80, _, 80, 0, f"{ALP} & SAP"),
    ("R11", "911", "Y", U, _, _, 1, _, _, 11, 0, 11, ALL_SYSTEMS),
]


@pytest.fixture
def inputs(spark, tables):
    def load_inputs(**rows_by_table):
        data_dir = tables(**rows_by_table)
        return read_feeds(spark, data_dir), read_source_names(spark, data_dir)

    return load_inputs


def read_partition_files(output_dir, pattern="*"):
    return {
        path: path.read_bytes()
        for path in Path(output_dir).glob(f"*/*={pattern}/part-*")
    }


def test_summary_matches_worked_example(spark, tables):
    actions = {"": "No Action Required", None: None}
    expected = [
        (*row, actions.get(systems, f"{systems} need to check"))
        for *row, systems in WORKED_SUMMARY
    ]
    summary_df = queries.recon_summary(spark, tables(**WORKED_EXAMPLE))
    actual_df = summary_df.drop("statement_date", "doc_date", "three_way_remarks")
    assert_same_rows(to_row_multiset(actual_df), expected)


def test_matcher_export_produces_same_summary(spark, inputs):
    feeds, source_names = inputs(**WORKED_EXAMPLE)
    headers = {column: header for header, column in matcher_export.HEADERS.items()}
    export_tables = {}
    for name, raw_df in feeds.items():
        export_df = raw_df.toDF(
            *(headers.get(column, column.upper()) for column in raw_df.columns)
        )
        export_df = export_df.drop("STATEMENT_DATE").withColumn(
            "Free Text", lit("kept")
        )
        export_tables[matcher_export.TABLE_NAMES[name]] = export_df

    export_feeds = matcher_export.as_feeds(BASE_DATE, export_tables)
    export_source_names = matcher_export.as_source_names(
        spark, dict(source_names.collect())
    )
    expected = to_row_multiset(build_classic_summary(feeds, source_names))
    assert_same_rows(
        to_row_multiset(build_classic_summary(export_feeds, export_source_names)),
        expected,
    )
    assert (
        build_detail_table(export_feeds, "partner", export_source_names).first()[
            "Free Text"
        ]
        == "kept"
    )


def test_total_summary_preserves_feed_totals(spark, awkward):
    summary_df = queries.recon_summary_total(spark, awkward)
    totals = summary_df.agg(
        *map(F.sum, ("sap_amount", "alp_amount", "capillary_amount"))
    ).first()
    feed_totals_df = (
        normalize_feeds(spark, awkward).groupBy("feed").sum("amount").orderBy("feed")
    )
    assert list(totals) == pytest.approx(
        [amount for _, amount in feed_totals_df.collect()], abs=1e-6
    )


def test_details_pass_unknown_columns_through(inputs):
    feeds, source_names = inputs(partner=[partner(status=U)])
    feeds["partner"] = (
        feeds["partner"]
        .drop("filename", "bill_number", "outlet_code")
        .selectExpr(
            "*", "1 AS `a.b`", "2 AS `a.b`", "3 AS amount", "4 AS feed", "5 AS action"
        )
    )
    detail_df = build_detail_table(feeds, "partner", source_names)
    row = detail_df.first().asDict()
    assert detail_df.columns[-4:] == ["card_tail", "a.b", "amount", "feed"]
    assert (row["a.b"], row["amount"], row["feed"], row["dc_amount"]) == (1, 3, 4, 10)
    assert row["action"] == f"{ALP} & SAP need to check"
    assert row["filename"] is None and row["bill_number"] is None


@pytest.mark.parametrize(
    ("feed", "column"), [("ledger", "doc_no"), ("partner", "dc_net_amount")]
)
def test_missing_column_is_reported_before_writing(
    spark, inputs, tmp_path, feed, column
):
    feeds, source_names = inputs(**WORKED_EXAMPLE)
    feeds[feed] = feeds[feed].drop(column)
    with pytest.raises(MissingColumnError, match=f"{feed}.*{column}"):
        build_classic_summary(feeds, source_names)
    with pytest.raises(MissingColumnError, match=f"{feed}.*{column}"):
        Report(spark, str(tmp_path)).run_all(feeds, source_names)
    assert not list(tmp_path.iterdir())


def test_header_collisions_are_rejected_before_writing(spark, inputs, tmp_path):
    feeds, source_names = inputs(**WORKED_EXAMPLE)
    feeds["partner"] = feeds["partner"].withColumn("source", lit("x"))
    with pytest.raises(UnwritableOutputError, match="SOURCE"):
        Report(spark, str(tmp_path)).run_all(feeds, source_names)
    assert not list(tmp_path.iterdir())


def test_strict_mode_rejects_invalid_rows(spark, tables, inputs, tmp_path):
    rows_by_table = {"loyalty": [loyalty(), loyalty(amount="1,200.50")]}
    with pytest.raises(InvalidRowError, match="1,200.50"):
        normalize_feeds(spark, tables(**rows_by_table), strict=True)
    with pytest.raises(InvalidRowError):
        Report(spark, str(tmp_path), strict=True).run_day(
            BASE_DATE, *inputs(**rows_by_table)
        )
    assert not list(tmp_path.iterdir())


def test_quarantine_is_idempotent(spark, awkward, tmp_path):
    quarantine_feed_rows(spark, awkward, str(tmp_path))
    rerun_df = quarantine_feed_rows(spark, awkward, str(tmp_path))
    assert_matches_sql(rerun_df, "quarantine_feed_rows", awkward)


def test_daily_run_fully_overwrites_only_its_date_partition(spark, inputs, tmp_path):
    report = Report(spark, str(tmp_path))
    next_day_rows = [
        ledger("KEPT", statement_date=date_at_offset(1)),
        ledger(amount="tbc", statement_date=date_at_offset(1)),
    ]
    invalid_bill = partner("OLD", bill_date="soon")
    report.run_all(
        *inputs(
            ledger=[ledger("OLD"), *next_day_rows],
            partner=[partner("OLD"), invalid_bill],
        )
    )
    quarantined_row = report.quarantine().filter("feed = 'partner'").first()
    assert quarantined_row.reason == "malformed date"
    assert quarantined_row.raw_columns == invalid_bill | {
        "statement_date": "2024-02-01"
    }
    next_day_files = read_partition_files(tmp_path, date_at_offset(1))

    counts = report.run_day(
        BASE_DATE,
        *inputs(loyalty=[loyalty("NEW"), loyalty(statement_date=date_at_offset(1))]),
    )
    assert [(row.feed, row.kind, row.row_count) for row in counts] == [
        ("loyalty", "action", 1),
        ("loyalty", "remark", 1),
    ]
    assert read_partition_files(tmp_path, date_at_offset(1)) == next_day_files
    assert to_row_multiset(report.summary(BASE_DATE), "reference") == {("NEW",): 1}
    assert (
        report.table("SAP_GL", BASE_DATE).isEmpty()
        and report.table(CAP, BASE_DATE).isEmpty()
    )
    assert to_row_multiset(report.quarantine(), "statement_date") == {
        (date_at_offset(1),): 1
    }


def test_written_tables_have_report_headers_and_sort_order(
    spark, awkward, tmp_path, group_limit
):
    group_limit(100)
    queries.recon_report_bundle(spark, awkward, str(tmp_path))
    for table in ("Summary", "SAP_GL", ALP, CAP):
        part_files = sorted(
            (tmp_path / table / f"STATEMENT_DATE={BASE_DATE}").glob("part-*")
        )
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        sort_keys = [(row["MATCHING_STATUS"], row["REFERENCE"]) for row in rows]
        assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
        assert all(name == name.upper() for name in rows[0])
    assert {"DATE", "SOURCE", "3_WAY_REMARKS", "2_WAY_REMARKS"} <= rows[0].keys()


def test_interrupted_backfill_resumes_with_missing_dates(
    spark, awkward, tmp_path, monkeypatch
):
    report = Report(spark, str(tmp_path))
    run_args = (
        read_feeds(spark, awkward),
        read_source_names(spark, awkward),
        "night-run",
        5,
    )
    write_quarantine = bundle.write_quarantine

    def fail_on_second_batch(feeds, path, dates):
        if date_at_offset(20) in dates:
            raise OSError("stopped on purpose")
        write_quarantine(feeds, path, dates)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(bundle, "write_quarantine", fail_on_second_batch)
        report.run_all(*run_args)
    assert report.run_all(*run_args) == [
        date_at_offset(offset) for offset in (2, 4, 9, 12, 20)
    ]
    resumed_df = queries.recon_report_bundle(spark, awkward, str(tmp_path), "night-run")
    assert_matches_sql(resumed_df, "recon_report_bundle", awkward)


def test_csv_report_with_total_summary(spark, inputs, tmp_path):
    report = Report(spark, str(tmp_path), file_format="csv", summary_mode="total")
    report.run_day(BASE_DATE, *inputs(**WORKED_EXAMPLE))
    assert to_row_multiset(
        report.manifest().filter("table_name IN ('Summary', 'SAP_GL')")
    ) == {
        (dt.date(2024, 2, 1), "Summary", "01022024", 15, 240, "", "R11"): 1,
        (dt.date(2024, 2, 1), "SAP_GL", "01022024", 11, 240, "R01", "R11"): 1,
    }


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_partition_schemas_are_merged_by_column_name(
    spark, inputs, tmp_path, file_format
):
    report = Report(spark, str(tmp_path), file_format)
    feeds, source_names = inputs(
        partner=[partner(), partner(statement_date=date_at_offset(1))]
    )
    for date, extra_column in ((BASE_DATE, "fee"), (date_at_offset(1), "tax")):
        partner_df = feeds["partner"].withColumn(
            extra_column, lit(f"{extra_column}-value")
        )
        report.run_day(date, feeds | {"partner": partner_df}, source_names)
    expected = [(BASE_DATE, "fee-value", None), (date_at_offset(1), None, "tax-value")]
    assert_same_rows(
        to_row_multiset(report.table(CAP), "STATEMENT_DATE", "FEE", "TAX"), expected
    )


def test_export_is_validated_per_partition_and_reconciled(
    spark, tables, tmp_path, caplog
):
    def write_export(date, drop_column=None):
        row = {
            matcher_export.exported_header(name): [value]
            for name, value in partner().items()
        }
        partition_dir = tmp_path / "export" / CAP / f"statement_date={date}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        table = pa.table(row).drop_columns(
            ["STATEMENT_DATE", *filter(None, [drop_column])]
        )
        pq.write_table(table, partition_dir / "part-0.parquet")

    output_dir = tmp_path / "report"
    command = [
        "export",
        f"--export={tmp_path}/export",
        f"--data={tables()}",
        f"--output={output_dir}",
    ]
    write_export(BASE_DATE)
    write_export(date_at_offset(1), drop_column="Date")
    assert main(command, spark) == 1
    assert "lacks required column(s): Date" in caplog.text and not output_dir.exists()

    write_export(date_at_offset(1), drop_column="CARD_TAIL")
    assert main(command, spark) == 0
    written_rows = to_row_multiset(
        Report(spark, str(output_dir)).table(CAP), "P_TRANSACTIONID", "CARD_TAIL"
    )
    assert_same_rows(written_rows, [("007", "1234"), ("007", None)])


def test_quarantine_release_is_idempotent(spark, tables, tmp_path):
    rows = [
        ledger(amount="12.50-"),
        ledger(amount="tbc"),
        ledger(statement_date=date_at_offset(1)),
    ]
    data_dir = tables(ledger=rows)
    for _run in range(2):
        queries.release_quarantined_rows(spark, data_dir, str(tmp_path))
    (released_row,) = spark.read.parquet(f"{tmp_path}/released").collect()
    assert (released_row.raw_columns["amount"], released_row.amount) == (
        "12.50-",
        -12.5,
    )
    report = Report(spark, str(tmp_path))
    assert to_row_multiset(report.quarantine(), "amount_text") == {("tbc",): 1}
    assert to_row_multiset(report.summary(), "statement_date", "sap_amount") == {
        (BASE_DATE, -12.5): 1
    }


def test_republishing_overwrites_sql_table(spark, tables, tmp_path):
    for rows_by_table in (WORKED_EXAMPLE, {"loyalty": [loyalty(""), loyalty(" ")]}):
        queries.publish_reconciled_table(spark, tables(**rows_by_table), str(tmp_path))
    published_df = spark.sql("SELECT reference FROM reconciled_transactions")
    assert_same_rows(to_row_multiset(published_df), [(None,), (" ",)])


@pytest.mark.parametrize("limit", [None, 2])
def test_paginates_by_offset_and_limit(spark, tables, group_limit, limit):
    group_limit(limit)
    pages_df = queries.reference_count_pages(
        spark, tables(**WORKED_EXAMPLE), offset=1, limits=(1, 2)
    )
    assert_same_rows(
        to_row_multiset(pages_df),
        [(1, 1, "R01", 2), (2, 1, "R01", 2), (2, 2, "R02", 1)],
    )
