"""Anomaly codes, per-result anomaly counts and the final review grade.

Flags are counted per ResultID before they meet the results, so the join
adds five numbers to each result instead of multiplying result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.functions.columns import anomaly_code
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy

# Review codes that are counted per result, with their count column.
COUNTED_CODES = {
    "anom_sub_95": "submit_95",
    "anom_amb_99": "ambient_99",
    "anom_amb_95": "ambient_95",
    "anom_WQS": "ViolateWQS",
    "anom_BelowLOQ": "BelowLOQ",
}
REVIEW_TRIGGER_CODES = ("ambient_99", "ambient_95", "submit_95", "ViolateWQS")

REVIEW_COLUMNS = [
    "ResultID", "ActivityID", "CharID", "StartDateTime", "Result", "RsltQual", "StoretQual",
    "Unit", "QCorigDQL", "AgencyPREC", "prelim_DQL", "final_DQL", *COUNTED_CODES, "DQLCmt",
]


def classify_anomalies(anomalies: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each flag with its review code; unknown or null types get a null code."""
    return anomalies.withColumn("code", anomaly_code(F.col("AnomalyType"), policy.anomaly_codes))


def flag_counts(classified: DataFrame) -> DataFrame:
    """Per flagged ResultID: the five counts and the number of unknown flags."""
    code = F.col("code")
    return classified.groupBy("ResultID").agg(
        F.count_if(code.isNull()).alias("_unknown"),
        *[F.count_if(code == c).alias(name) for name, c in COUNTED_CODES.items()],
    )


def with_flag_counts(results: DataFrame, classified: DataFrame) -> DataFrame:
    """`results` with the five counts by ResultID; zero without flags or with any unknown flag."""
    joined = results.join(flag_counts(classified), "ResultID", "left")
    hidden = F.coalesce(F.col("_unknown"), F.lit(0)) > 0
    return joined.withColumns({
        n: F.when(hidden, F.lit(0)).otherwise(F.coalesce(F.col(n), F.lit(0))).cast("bigint") for n in COUNTED_CODES
    }).drop("_unknown")


def anomaly_counts(pending: DataFrame, classified: DataFrame) -> DataFrame:
    """Five counts per pending result; zero without flags or with any unknown flag."""
    return with_flag_counts(pending.select("ResultID"), classified)


def review_reasons(policy: GradingPolicy = DEFAULT_POLICY) -> dict:
    """Non-null reasons for review, from prelim_DQL and the anomaly counts."""
    prelim = F.col("prelim_DQL")
    low = F.coalesce(prelim < "C", F.lit(False))
    return {
        "by_marker": F.coalesce(prelim > "H", F.lit(False)),
        "by_ambient_99": low & (F.col("anom_amb_99") > 0),
        "by_wqs": low & (F.col("anom_WQS") > 0),
        "by_submission_ambient_95": low & (F.col("anom_sub_95") > 0) & (F.col("anom_amb_95") > 0),
    }


def final_grade_expr(policy: GradingPolicy = DEFAULT_POLICY):
    """'Anom' for anomalous grades below C or for markers; otherwise the preliminary grade."""
    r = review_reasons(policy)
    sent = r["by_marker"] | r["by_ambient_99"] | r["by_wqs"] | r["by_submission_ambient_95"]
    return F.when(sent, F.lit(policy.review_grade)).otherwise(F.col("prelim_DQL"))


def graded_results(preliminary: DataFrame, classified: DataFrame,
                   policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Preliminary grades with anomaly counts, final grade and every carried column."""
    return with_flag_counts(preliminary, classified).withColumns(
        {"final_DQL": final_grade_expr(policy), "DQLCmt": F.lit("")})


def final_grades(preliminary: DataFrame, classified: DataFrame,
                 policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The review table: one row per pending result, in review column order."""
    return graded_results(preliminary, classified, policy).select(*REVIEW_COLUMNS)
