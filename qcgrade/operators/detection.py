"""Anomaly detection: percentile tails and water-quality standards.

These produce the anomaly types that grading reads. Thresholds are exact percentiles
(see `operators.quantiles`), one row per group; every measured value meets the
thresholds of all its groups and the limits of its standard in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.operators.enrich import attach_activity
from qcgrade.operators.quantiles import broadcast_if_small, percentiles
from qcgrade.sources.sinks import stored

# Value stored instead of a measurement; never a real value.
SENTINEL = -9999.0

DETECTION_COLUMNS = ["ResultID", "SubID", "MLocID", "CharID", "Result", "AnomalyType", "threshold"]


@dataclass(frozen=True)
class TailRule:
    """Flag values above the `upper` or below the `lower` percentile of a group."""

    keys: tuple[str, ...]
    lower: int
    upper: int
    lower_type: str
    upper_type: str


# Submission and station tails, in the anomaly type names grading reads.
SUBMISSION_RULES = (
    TailRule(("SubID", "CharID"), 5, 95, "Lowest5%SubmValues", "Highest95%SubmValues"),
    TailRule(("SubID", "CharID"), 10, 90, "Lowest10%SubmValues", "Highest90%SubmValues"),
    TailRule(("SubID", "MLocID", "CharID"), 5, 95, "Lowest5%SubmStnValues", "Highest95%SubmStnValues"),
)
# Ambient (all submissions) tails per characteristic.
AMBIENT_RULES = (
    TailRule(("CharID",), 1, 99, "Lowest1%AmbientValues", "Highest99%AmbientValues"),
    TailRule(("CharID",), 5, 95, "Lowest5%AmbientValues", "Highest95%AmbientValues"),
)
# Flag of each kind of limit in the standards table.
STANDARD_TYPES = {"Protective": "ViolatesWQStandard", "LessProtective": "ViolatesLessProtectiveWQStandard"}
# Every type that detection can produce.
DETECTED_TYPES = tuple(
    t for r in SUBMISSION_RULES + AMBIENT_RULES for t in (r.lower_type, r.upper_type)) + tuple(STANDARD_TYPES.values())


def is_measured(value: Column) -> Column:
    """True for a stored value that is a measurement: not null, NaN or the sentinel."""
    return value.isNotNull() & ~F.isnan(value) & (value != SENTINEL)


def measured_values(results: DataFrame, activities: DataFrame) -> DataFrame:
    """Results with a usable value, with the submission and station of their activity."""
    vals = results.where(is_measured(F.col("Result"))).select("ResultID", "ActivityID", "CharID", "Result", "Unit")
    return attach_activity(vals, activities, ["SubID", "MLocID"]).select(
        "ResultID", "SubID", "MLocID", "CharID", "Result", "Unit"
    )


def standard_limits(standards: DataFrame) -> DataFrame:
    """One row per characteristic and lower-case unit with the strictest of its limits.

    A value breaks one of several standards exactly when it breaks the strictest limit
    on that side, so results meet one row however many standards apply to them.
    Standards without a unit match nothing.
    """
    limits = [F.max(f"{kind}Min").alias(f"{kind}Min") for kind in STANDARD_TYPES]
    limits += [F.min(f"{kind}Max").alias(f"{kind}Max") for kind in STANDARD_TYPES]
    return standards.where(F.col("Unit").isNotNull()).groupBy("CharID", F.lower("Unit").alias("limit_unit")).agg(*limits)


def with_limits(values: DataFrame, standards: DataFrame) -> DataFrame:
    """`values` with the limits for their characteristic and unit (null where there are none)."""
    limits = broadcast_if_small(standard_limits(standards))
    return values.withColumn("limit_unit", F.lower("Unit")).join(limits, ["CharID", "limit_unit"], "left").drop("limit_unit")


def broken_limit(kind: str) -> Column:
    """The limit of that kind that `Result` breaks, or null."""
    value, low, high = F.col("Result"), F.col(f"{kind}Min"), F.col(f"{kind}Max")
    return F.when(value < low, low).when(value > high, high)


def anomaly_flags(values: DataFrame, rules: Sequence[TailRule], standards: DataFrame | None = None) -> DataFrame:
    """Flags of `values` under the rules and standards: at most one per result row and type."""
    values = marked = stored(values, "measured-values")
    value, flags = F.col("Result"), []

    def flag(kind: str, threshold: Column) -> Column:
        return F.when(threshold.isNotNull(), F.struct(F.lit(kind).alias("AnomalyType"), threshold.alias("threshold")))

    for at, keys in enumerate(dict.fromkeys(r.keys for r in rules)):
        alike = [r for r in rules if r.keys == keys]
        percents = sorted({p for r in alike for p in (r.lower, r.upper)})
        grouped = values.dropna(subset=list(keys))
        bounds = stored(percentiles(grouped, keys, "Result", percents), "percentiles")
        named = bounds.withColumnsRenamed({f"p{p}": f"_{at}_{p}" for p in percents})
        marked = marked.join(broadcast_if_small(named), list(keys), "left")
        for r in alike:
            low, high = F.col(f"_{at}_{r.lower}"), F.col(f"_{at}_{r.upper}")
            flags += [flag(r.lower_type, F.when(value < low, low)), flag(r.upper_type, F.when(value > high, high))]
    if standards is not None:
        marked = with_limits(marked, standards)
        flags += [flag(name, broken_limit(kind)) for kind, name in STANDARD_TYPES.items()]
    return marked.withColumn("_flag", F.explode(F.array_compact(F.array(*flags)))).select(
        *DETECTION_COLUMNS[:-2], "_flag.AnomalyType", "_flag.threshold")


def submission_percentile_anomalies(results: DataFrame, activities: DataFrame) -> DataFrame:
    """Submission and station tail flags for every measured result."""
    return anomaly_flags(measured_values(results, activities), SUBMISSION_RULES)


def ambient_percentile_anomalies(results: DataFrame, activities: DataFrame, standards: DataFrame) -> DataFrame:
    """Ambient tail flags per characteristic and violations of the water-quality standards."""
    return anomaly_flags(measured_values(results, activities), AMBIENT_RULES, standards)


def detected_anomalies(results: DataFrame, activities: DataFrame, standards: DataFrame) -> DataFrame:
    """Flags of all `DETECTED_TYPES`."""
    return anomaly_flags(measured_values(results, activities), SUBMISSION_RULES + AMBIENT_RULES, standards)
