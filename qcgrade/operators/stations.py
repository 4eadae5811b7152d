"""What well-graded routine measurements say about each station: standards and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.operators.detection import STANDARD_TYPES, broken_limit, is_measured, with_limits
from qcgrade.operators.enrich import attach_activity
from qcgrade.operators.quantiles import percentiles
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy
from qcgrade.sources.sinks import stored

WELL_GRADED = ("A", "B")
SERIES = ["MLocID", "CharID", "unit"]


def well_graded_values(preliminary: DataFrame, activities: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Measured routine results graded A or B before review, with the station of their activity."""
    rows = preliminary.where(F.col("prelim_DQL").isin(*WELL_GRADED) & F.col("ActivityType").isin(*policy.routine_types)
                             & is_measured(F.col("Result")))
    return attach_activity(rows.select("ResultID", "ActivityID", "CharID", "StartDateTime", "Result", "Unit"), activities,
                           ["MLocID"])


def standards_assessment(values: DataFrame, standards: DataFrame) -> DataFrame:
    """Per station and characteristic: values with a protective limit, and how many break the standards."""
    judged = with_limits(values, standards).where("ProtectiveMin IS NOT NULL OR ProtectiveMax IS NOT NULL")
    violations, severe = (F.count(broken_limit(kind)) for kind in STANDARD_TYPES)
    return judged.groupBy("MLocID", "CharID").agg(
        F.count(F.lit(1)).alias("results"), violations.alias("violations"), severe.alias("severe"),
    ).withColumn("violation_pct", 100 * F.col("violations") / F.col("results"))


def seasonal_trends(values: DataFrame) -> DataFrame:
    """Seasonal Kendall test per station, characteristic and unit.

    Each month of each year counts with its median (of two middle values, the smaller),
    and is compared with the same month of other years. So a series has at most one value a
    month and one pair per month and two years, however many rows it has.
    """
    dated = values.where("StartDateTime IS NOT NULL AND MLocID IS NOT NULL AND abs(Result) < double('infinity')").select(
        "MLocID", "CharID", F.coalesce(F.lower("Unit"), F.lit("")).alias("unit"), F.col("Unit").isNull().alias("no_unit"),
        F.year("StartDateTime").alias("year"), F.month("StartDateTime").alias("month"), "Result")
    series = [*SERIES, "no_unit"]
    monthly = stored(percentiles(dated, [*series, "month", "year"], "Result", [50]), "monthly-medians")
    seasons = monthly.groupBy(*series, "month").agg(F.array_sort(F.collect_list(F.struct("year", "p50"))).alias("years"))

    ties = monthly.groupBy(*series, "month", "p50").agg(F.count(F.lit(1)).alias("t"))
    spread = lambda n: F.col(n) * (F.col(n) - 1) * (2 * F.col(n) + 5)
    tied = ties.groupBy(*series, "month").agg(F.sum("t").alias("m"), F.sum(spread("t")).alias("ties"))
    variance = tied.groupBy(*series).agg((F.sum(spread("m") - F.col("ties")) / 18).alias("v"))

    pairs = seasons.select(*series, "years", F.posexplode("years").alias("at", "earlier")).select(
        *series, "earlier", F.explode(F.expr("slice(years, at + 2, size(years))")).alias("later"))
    rise = F.col("later.p50") - F.col("earlier.p50")
    order = F.when(F.col("later.p50") > F.col("earlier.p50"), 1).when(F.col("later.p50") < F.col("earlier.p50"), -1).otherwise(0)
    found = pairs.groupBy(*series).agg(
        F.count(F.lit(1)).alias("comparisons"), F.sum(order).cast("long").alias("s"),
        F.median(rise / (F.col("later.year") - F.col("earlier.year"))).alias("slope"))
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("v"))
    return found.join(variance, series).select(
        "MLocID", "CharID", F.when(~F.col("no_unit"), F.col("unit")).alias("unit"), "comparisons", "s", "slope", z.alias("z"))
