"""Task count must scale with input size so that the data per task stays bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from crossfoot import sizing
from crossfoot.operators.range_sort import compute_balanced_ranges
from crossfoot.plans.report import queries, summary
from crossfoot.plans.report.summary import totals_of
from crossfoot.workspace import materialize
from tests.support.feeds import ledger
from tests.support.tables import assert_matches_sql

REFERENCE_COUNT = 6_000


def max_partition_row_count(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def one_partition(spark):
    with sizing.with_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


@pytest.fixture
def totalled(tables, one_partition, monkeypatch):
    """Return an input folder and a list of the largest partition's row count per `totals_of` call.

    The size thresholds are lowered so that the input is treated as large.
    """
    monkeypatch.setattr(sizing, "SCAN_BYTES", 8 << 10)
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 4 << 10)
    max_row_counts = []

    def spy_on_totals(df):
        max_row_counts.append(max_partition_row_count(materialize(totals_of(df))))
        return totals_of(df)

    monkeypatch.setattr(summary, "totals_of", spy_on_totals)
    return (
        tables(ledger=[ledger(f"R{i}") for i in range(REFERENCE_COUNT)]),
        max_row_counts,
    )


@pytest.fixture(autouse=True)
def no_least_partition_size(spark):
    with sizing.with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        yield


def test_report_task_count_scales_with_feed_size(spark, totalled):
    folder, max_row_counts = totalled
    assert_matches_sql(
        queries.recon_report_bundle(spark, folder), "recon_report_bundle", folder
    )
    assert max(max_row_counts) < REFERENCE_COUNT / 3
    assert spark.conf.get(sizing.PARTITIONS_SETTING, None) is None


def test_loss_audit_task_count_scales_with_feed_size(spark, totalled, monkeypatch):
    folder, _ = totalled
    tracker = spark.sparkContext.statusTracker()
    job_group = "loss-audit"
    monkeypatch.setattr(summary, "totals_of", totals_of)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        losses = queries.summary_loss_audit(spark, folder).toArrow()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_matches_sql(losses, "summary_loss_audit", folder)
    # A job's stage IDs include its upstream shuffles, so this selects the two per-reference stages.
    job_stage_ids = (
        list(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )
    task_counts = [
        tracker.getStageInfo(max(ids)).numTasks
        for ids in job_stage_ids
        if len(ids) in (2, 3)
    ]
    assert len(task_counts) == 2 and min(task_counts) > 3


def test_range_sort_keeps_partition_size_bounded(spark, one_partition, group_limit):
    group_limit(100)
    df = spark.range(REFERENCE_COUNT).selectExpr("id", "1 AS weight")
    sorted_df = compute_balanced_ranges(df, ["id"], "weight", REFERENCE_COUNT).sort(
        df, ["id"]
    )
    assert max_partition_row_count(materialize(sorted_df)) < 1_000


def test_with_settings_restores_conf_when_contexts_exit_out_of_order(spark):
    conf_key = sizing.PARTITIONS_SETTING
    first, second = (
        sizing.with_settings(spark, {conf_key: count}) for count in (11, 12)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "12"
    assert spark.conf.get(conf_key, None) is None
