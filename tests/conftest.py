import os
from pathlib import Path

import pytest

from crossfoot.operators.skew import GROUP_ROWS_SETTING
from crossfoot.session import build_session
from tests.support.feeds import generate_edge_case_feeds
from tests.support.mail import SEARCHES, generate_edge_case_mailbox
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which would double CPU time on these tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone. Apia is far from UTC and skipped 2011-12-30.
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a scale factor to its directory of supplied tables."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture(scope="session")
def mailbox():
    return generate_edge_case_mailbox(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, mailbox):
    """Return a directory of small edge-case tables with ties, nulls, duplicates and skewed keys."""
    messages = [message.row() for message in mailbox]
    data_dir = tmp_path_factory.mktemp("awkward")
    return write_tables(
        data_dir,
        **generate_edge_case_feeds(seed=1),
        messages=messages,
        searches=SEARCHES,
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes tables to a new directory; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def group_limit(spark):
    """Yield a setter for the group split threshold, so small inputs exercise skew handling."""
    yield lambda max_rows: max_rows and spark.conf.set(
        GROUP_ROWS_SETTING, str(max_rows)
    )
    spark.conf.unset(GROUP_ROWS_SETTING)
