"""Queries on the measurements themselves: duplicate precision, standards and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qcgrade.operators import precision, stations
from qcgrade.plans.grading_run import GradingRun
from qcgrade.sources.readers import read_table


def _pairs(spark: SparkSession, location: str) -> DataFrame:
    return precision.duplicate_pairs(read_table(spark, location, "results"), read_table(spark, location, "activities"))


def duplicate_precision(spark: SparkSession, location: str) -> DataFrame:
    """Every duplicate's result with the routine result it repeats and how far they differ."""
    return _pairs(spark, location).select(*precision.PRECISION_COLUMNS)


def duplicate_quality_shifts(spark: SparkSession, location: str) -> DataFrame:
    """When the agreement of duplicate and routine samples shifted at each station."""
    return precision.quality_shifts(_pairs(spark, location))


def _well_graded(run: GradingRun) -> DataFrame:
    return stations.well_graded_values(run.preliminary, run.tables.activities, run.policy)


def station_standards_assessment(spark: SparkSession, location: str) -> DataFrame:
    """How often well-graded routine measurements break the water-quality standards, per station."""
    run = GradingRun.from_location(spark, location)
    return stations.standards_assessment(_well_graded(run), read_table(spark, location, "wq_standards"))


def station_trends(spark: SparkSession, location: str) -> DataFrame:
    """Whether well-graded routine measurements rise or fall over the years, per station."""
    return stations.seasonal_trends(_well_graded(GradingRun.from_location(spark, location)))
