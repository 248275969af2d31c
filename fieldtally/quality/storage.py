"""Monitoring checks for the nightly dataset size log."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.ordering import with_previous
from fieldtally.operators.validation import sequential_values


def growth_alerts(size_log: DataFrame, threshold_pct: float = 10) -> DataFrame:
    """Return log entries where a dataset grew by more than `threshold_pct` percent since its previous entry."""
    entries = with_previous(size_log, ["dataset"], ["entry_id"], ["size_bytes"])
    previous_bytes = F.col("previous.size_bytes")
    scaled_delta = (F.col("size_bytes").cast("decimal(20,0)") - previous_bytes) * 100
    alerts = entries.filter(
        (previous_bytes > 0)
        & (scaled_delta > previous_bytes * F.lit(Decimal(str(threshold_pct))))
    )
    growth_pct = (scaled_delta.cast("double") / previous_bytes).alias("growth_pct")
    return alerts.select(
        *size_log.columns, previous_bytes.alias("previous_bytes"), growth_pct
    )


def find_size_log_gaps(size_log: DataFrame) -> DataFrame:
    """Return log entries that are not dated exactly one day after their dataset's previous entry."""
    log_dates = size_log.select("entry_id", "dataset", "logged_on")
    gaps = sequential_values(log_dates, "logged_on", 1, ["dataset"], ["entry_id"])
    return gaps.withColumnRenamed("previous_value", "previous_on").withColumn(
        "step_days", F.datediff("logged_on", "previous_on")
    )
