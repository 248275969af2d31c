"""Helpers for loading a directory of tables as the input snapshot for built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.times import to_utc
from fieldtally.ingest.feeds import parse_pull_deliveries, parse_push_deliveries
from fieldtally.reports.model import Reports
from fieldtally.settings import push_secret
from fieldtally.sources.warehouse import Warehouse

REPORT_TIME_SETTING = "spark.fieldtally.reportTime"

# Snapshot timestamp of the sample tables, and the dummy secret used to sign their requests.
SAMPLE_REPORT_TIME = datetime(2026, 4, 1, tzinfo=UTC)
SAMPLE_SECRET = "field-demo-secret"


def get_report_time(spark: SparkSession) -> datetime:
    """Return the as-of timestamp from the session config, defaulting to the sample snapshot time."""
    configured_time = spark.conf.get(REPORT_TIME_SETTING, None)
    return (
        to_utc(datetime.fromisoformat(configured_time))
        if configured_time
        else SAMPLE_REPORT_TIME
    )


def get_push_secret(spark: SparkSession) -> str:
    """Return the session's push secret, defaulting to the sample secret."""
    return push_secret(spark, fallback=SAMPLE_SECRET)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a single table from `data_dir`."""
    return Warehouse.scratch(spark, data_dir).read(table_name)


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, in the order given."""
    return list(map(Warehouse.scratch(spark, data_dir).read, table_names))


def reports(spark: SparkSession, data_dir: str, shared: bool = False) -> Reports:
    """Return the reports for `data_dir` as of the report time. Set `shared` when a query reads many of them."""
    return Reports(
        Warehouse.scratch(spark, data_dir), get_report_time(spark), shared=shared
    )


def read_pull_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read and parse deliveries from the pull feed."""
    return parse_pull_deliveries(warehouse.read("pull_batches"))


def read_push_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read and parse deliveries from the push feed."""
    return parse_push_deliveries(
        warehouse.read("push_requests"),
        warehouse.read("registered_forms"),
        get_push_secret(warehouse.spark),
    )
