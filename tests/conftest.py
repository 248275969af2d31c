from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fieldtally.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from fieldtally.queries import get_all_queries
from fieldtally.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            # Thousands of tiny stages each run once, so the optimizing JIT compiler costs far more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that exercises the large-data code paths on small inputs.

    Broadcast joins are disabled, hot keys are salted, and groups span partitions. The time zone and ANSI mode are
    also non-default, since results must not depend on either.
    """
    session = spark.newSession()
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.mapKeyDedupPolicy": "EXCEPTION",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@dataclass
class Snapshot:
    """A directory of input tables and the futures of the predefined queries submitted against it."""

    spark: SparkSession
    folder: str
    runs: dict[str, Future] = field(default_factory=dict)

    def start(self, name: str, pool: ThreadPoolExecutor) -> None:
        if name not in self.runs:
            self.runs[name] = pool.submit(
                lambda: get_all_queries()[name](self.spark, self.folder).toArrow()
            )

    def result(self, name: str) -> pa.Table:
        return self.runs[name].result()


@pytest.fixture(scope="session", autouse=True)
def snapshots(request, spark, strained_spark, data_dir, tmp_path_factory):
    """Run the selected tests' queries in background threads, since query planning dominates runtime on small data."""
    snapshots_by_kind = {
        "sample": Snapshot(spark, str(data_dir / "sf0.01")),
        "awkward": Snapshot(
            strained_spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
        ),
        "empty": Snapshot(spark, write_empty_tables(tmp_path_factory.mktemp("empty"))),
    }
    pool = ThreadPoolExecutor(4)
    for item in filter(_is_query_test, request.session.items):
        snapshots_by_kind[item.callspec.params["snapshot"]].start(
            item.callspec.params["name"], pool
        )
    yield snapshots_by_kind
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=_is_query_test)


def _is_query_test(item) -> bool:
    return "snapshot" in item.fixturenames
