"""Reconciling stored anomaly flags with newly detected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.operators.detection import DETECTED_TYPES

REFRESH_COLUMNS = ["ResultID", "AnomalyType", "status", "stored_flags"]


def flag_refresh(stored_flags: DataFrame, detected: DataFrame) -> DataFrame:
    """Every (ResultID, AnomalyType) that is stored or detected, with what becomes of it.

    `kept` pairs are both, `new` ones only detected. Pairs only stored are `withdrawn` if
    detection could have found their type, and `other` if not (a null type included).
    """
    pair = ["ResultID", "AnomalyType"]
    sides = stored_flags.select(*pair, F.lit(1).alias("stored"), F.lit(0).alias("found")).unionByName(
        detected.select(*pair, F.lit(0).alias("stored"), F.lit(1).alias("found")))
    pairs = sides.groupBy(*pair).agg(F.sum("stored").alias("stored_flags"), (F.sum("found") > 0).alias("found"))
    status = (
        F.when(F.col("found"), F.when(F.col("stored_flags") > 0, "kept").otherwise("new"))
        .when(is_detectable(F.col("AnomalyType")), "withdrawn").otherwise("other"))
    return pairs.withColumn("status", status).select(*REFRESH_COLUMNS)


def is_detectable(anomaly_type: Column) -> Column:
    """Whether detection produces this type; false for null."""
    return F.coalesce(anomaly_type.isin(*DETECTED_TYPES), F.lit(False))


def refreshed_flags(stored_flags: DataFrame, refresh: DataFrame) -> DataFrame:
    """The anomalies table after the refresh: withdrawn rows gone, a row for every new pair.

    New rows take unused AnomalyIDs above the greatest stored one (unique, with gaps) and
    are null in all other columns. Every other row stays as it is, repeats included.
    """
    pair = ["ResultID", "AnomalyType"]
    gone = refresh.where("status = 'withdrawn'").select(*pair)  # its types are never null
    greatest = stored_flags.agg(F.coalesce(F.max("AnomalyID"), F.lit(0))).first()[0]
    new = refresh.where("status = 'new'").select(
        *pair, (F.monotonically_increasing_id() + F.lit(greatest + 1)).alias("AnomalyID"))
    return stored_flags.join(gone, pair, "left_anti").unionByName(new, allowMissingColumns=True).select(*stored_flags.columns)
