"""Small hand-built source tables for rule tests.

Every row here is made up for the tests: submissions, groups, grades and
times are chosen to hit one branch of a grading rule each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, types as T

from qcgrade.sources.readers import SourceTables, conform

RESULT_FIELDS = ["ResultID", "ActivityID", "CharID", "Result", "RsltQual", "StoretQual", "Unit",
                 "QCorigDQL", "AgencyPREC", "RsltStatus", "StoredDQL"]
ACTIVITY_FIELDS = ["ActivityID", "SubID", "ActivityType", "StartDateTime", "MLocID"]


def _schema(fields, types):
    return T.StructType([T.StructField(f, types.get(f, T.StringType())) for f in fields])


RESULT_SCHEMA = _schema(RESULT_FIELDS, {"Result": T.DoubleType()})
ACTIVITY_SCHEMA = _schema(ACTIVITY_FIELDS, {"StartDateTime": T.TimestampNTZType()})
GROUP_SCHEMA = _schema(["ActivityID", "ActGrpID"], {})
ANOMALY_SCHEMA = _schema(["AnomalyID", "ResultID", "AnomalyType"], {"AnomalyID": T.LongType()})


def day(n: int, seconds: int = 0) -> dt.datetime:
    return dt.datetime(2020, 6, 1) + dt.timedelta(days=n, seconds=seconds)


class Tables:
    """Accumulates rows of the four tables, one sample at a time."""

    def __init__(self):
        self.results, self.activities, self.groups, self.anomalies = [], [], [], []
        self._n = 0

    def sample(self, sub="S1", kind="FM", grade=None, char="ec", groups=("G1",), when=None,
               status="Preliminary", activity_id=None, result_id=None, value=1.0):
        """One result on its own activity, in the given groups; returns the ResultID."""
        self._n += 1
        aid = activity_id or f"{sub}-A{self._n:04d}-{kind}"
        rid = result_id or f"{sub}-R{self._n:04d}"
        if not any(a[0] == aid for a in self.activities):
            self.activities.append((aid, sub, kind, when or day(1), "L1"))
            for g in groups:
                self.groups.append((aid, g))
        self.results.append((rid, aid, char, value, None, None, "mg/L", None, grade, status, None))
        return rid

    def flag(self, result_id, anomaly_type):
        self.anomalies.append((len(self.anomalies) + 1, result_id, anomaly_type))

    def build(self, spark: SparkSession) -> SourceTables:
        return SourceTables(
            conform(spark.createDataFrame(self.results, RESULT_SCHEMA), "results"),
            conform(spark.createDataFrame(self.activities, ACTIVITY_SCHEMA), "activities"),
            conform(spark.createDataFrame(self.groups, GROUP_SCHEMA), "activity_groups"),
            conform(spark.createDataFrame(self.anomalies, ANOMALY_SCHEMA), "anomalies"),
        )
