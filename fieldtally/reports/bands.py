"""Threshold bands used to colour-code dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names mapped to their inclusive lower bounds, in descending order.
QUALITY_BANDS = {"excellent": 90, "good": 75, "watch": 60, "needs_review": 0}
RISK_BANDS = {"critical": 70, "high": 40, "watch": 1, "healthy": 0}
DUPLICATE_SEVERITIES = {"critical": 5, "high": 3, "medium": 0}


def assign_band(value: Column, thresholds: Mapping[str, int]) -> Column:
    """Return the first band whose threshold `value` meets or exceeds, or null if `value` is null."""
    return F.coalesce(
        *(F.when(value >= threshold, band) for band, threshold in thresholds.items())
    )


def quality_band(percentage: Column) -> Column:
    """Return the quality band for a score or approval rate."""
    return assign_band(percentage, QUALITY_BANDS)


def needs_review(percentage_col: str) -> Column:
    """Check whether a score or approval rate is below the "good" threshold and needs supervisor review."""
    return F.col(percentage_col) < QUALITY_BANDS["good"]


def is_high_risk(risk_band_col: str) -> Column:
    """Check whether a risk band is "critical" or "high"."""
    return F.col(risk_band_col).isin("critical", "high")
