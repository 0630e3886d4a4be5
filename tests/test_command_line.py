from types import SimpleNamespace

import pytest

from crossfoot.catalog import QUERIES
from crossfoot.cli import main
from crossfoot.workspace import (
    OUTPUT_FOLDER_SETTING,
    new_output_folder,
    get_shared_folder,
)


@pytest.fixture
def run(spark, awkward, tmp_path):
    return lambda *args: main(
        [*args, "--data", awkward, "--output", str(tmp_path)], spark
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()


@pytest.mark.parametrize(
    ("words", "status", "written"),
    [
        (
            ["daily", "--date", "2024-02-01"],
            0,
            "Summary/STATEMENT_DATE=2024-02-01/*.parquet",
        ),
        (["backfill", "--format", "csv"], 0, "SAP_GL/STATEMENT_DATE=2024-02-21/*.csv"),
        (
            ["ingest", "--subject", "Relevé", "--mode", "all"],
            0,
            "feeds/combined.csv/part-*",
        ),
        (["ingest", "--subject", "Never sent"], 1, "file_audit"),
        (["searches"], 1, "feeds/inbound/2.csv/part-*"),
        (["stream", "hourly"], 0, "totals/load=0/_SUCCESS"),
        (["query", "total_amount"], 0, "*.parquet"),
    ],
)
def test_command_exit_code_and_output_files(run, tmp_path, words, status, written):
    assert run(*words) == status
    assert list(tmp_path.glob(written))


def test_validation_failure_is_logged_without_a_traceback(run, tmp_path, caplog):
    assert run("daily", "--date", "2024-02-01", "--strict") == 1
    assert "malformed" in caplog.text and not list(tmp_path.iterdir())


def test_shared_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_output_folder_is_configurable_and_outside_checkpoint_dir(spark):
    session = spark.newSession()
    assert spark.conf.get("spark.checkpoint.dir") not in new_output_folder(
        session, "report"
    )
    session.conf.set(OUTPUT_FOLDER_SETTING, "hdfs:///results")
    assert new_output_folder(session, "report").startswith("hdfs:///results/report-")


def test_reprocess_rebuilds_feeds_from_store(spark, awkward, run, tmp_path):
    store_path = str(tmp_path / "store")
    assert main(["land", "--data", awkward, "--output", store_path], spark) == 0
    assert run("reprocess", "--store", store_path) == 0
    assert list(tmp_path.glob("feeds/inbound/1.csv/part-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
