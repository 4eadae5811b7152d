"""Declared schemas of the four source tables and of the water-quality standards.

Each table declares the columns grading needs and their Spark types. Extra
columns in the source pass through untouched; a missing required column is
an error at read time, before any job runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
L = T.LongType()

TABLE_NAMES = ("results", "activities", "activity_groups", "anomalies")

# Columns that grading reads, with their declared types.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "results": {
        "ResultID": S,
        "ActivityID": S,
        "CharID": S,
        "Result": D,
        "RsltQual": S,
        "StoretQual": S,
        "Unit": S,
        "QCorigDQL": S,
        "AgencyPREC": S,
        "RsltStatus": S,
    },
    "activities": {
        "ActivityID": S,
        "SubID": S,
        "ActivityType": S,
        "StartDateTime": TS,
    },
    "activity_groups": {
        "ActivityID": S,
        "ActGrpID": S,
    },
    "anomalies": {
        "ResultID": S,
        "AnomalyType": S,
    },
    "wq_standards": {
        "CharID": S,
        "Unit": S,
        "ProtectiveMin": D,
        "ProtectiveMax": D,
        "LessProtectiveMin": D,
        "LessProtectiveMax": D,
    },
}

# Optional columns some reports use; typed when present.
OPTIONAL_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "results": {"StoredDQL": S},
    "activities": {"MLocID": S},
    "activity_groups": {"AG2AComment": S},
    "anomalies": {"AnomalyID": L},
    "wq_standards": {"StandardID": L},
}


def declared_schema(table: str) -> T.StructType:
    """The required columns of a table as a StructType, in declared order."""
    return T.StructType(
        [T.StructField(name, dtype, True) for name, dtype in REQUIRED_COLUMNS[table].items()]
    )


# The review table, in output column order.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("ResultID", S),
        T.StructField("ActivityID", S),
        T.StructField("CharID", S),
        T.StructField("StartDateTime", TS),
        T.StructField("Result", D),
        T.StructField("RsltQual", S),
        T.StructField("StoretQual", S),
        T.StructField("Unit", S),
        T.StructField("QCorigDQL", S),
        T.StructField("AgencyPREC", S),
        T.StructField("prelim_DQL", S),
        T.StructField("final_DQL", S),
        T.StructField("anom_sub_95", L),
        T.StructField("anom_amb_99", L),
        T.StructField("anom_amb_95", L),
        T.StructField("anom_WQS", L),
        T.StructField("anom_BelowLOQ", L),
        T.StructField("DQLCmt", S),
    ]
)
