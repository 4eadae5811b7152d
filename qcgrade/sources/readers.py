"""Readers for the four source tables: Parquet folders, other file formats or JDBC.

A reader checks the required columns of `schemas.REQUIRED_COLUMNS`, casts
them to their declared types and keeps every other column as stored. A
sampling time stored as text is read in month/day/year form. Values
are never trimmed, case-folded or deduplicated here; grading depends on the
stored text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from qcgrade.functions.columns import sampling_time

from qcgrade.sources.schemas import OPTIONAL_COLUMNS, REQUIRED_COLUMNS, TABLE_NAMES


class MissingColumnsError(ValueError):
    """A source table lacks columns that grading requires."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check required columns, cast them to declared types, keep extra columns."""
    required = REQUIRED_COLUMNS[table]
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns {missing}")
    typed = {**required, **{k: v for k, v in OPTIONAL_COLUMNS[table].items() if k in present}}
    fields = {f.name: f.dataType for f in df.schema.fields}
    casts = {name: F.col(name).cast(dtype) for name, dtype in typed.items() if fields[name] != dtype}
    if table == "activities" and isinstance(fields["StartDateTime"], T.StringType):
        casts["StartDateTime"] = sampling_time(F.col("StartDateTime"))
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one source table stored as `<location>/<table>.<fmt>` and conform it."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    return conform(reader.load(f"{location.rstrip('/')}/{table}.{fmt}"), table)


@dataclass(frozen=True)
class JdbcSplit:
    """How to read a database table in `parts` parallel queries.

    `column` is a numeric, date or timestamp column of the table, and its values
    between `lower` and `upper` are split evenly. Rows outside these bounds, and
    those without a value, are read too: the bounds shape the parts and filter nothing.
    """

    column: str
    lower: str | int
    upper: str | int
    parts: int


def jdbc_options(url: str, db_table: str, properties: Mapping[str, str] | None = None,
                 split: JdbcSplit | None = None) -> dict[str, str]:
    """Options of Spark's JDBC reader for one table."""
    options = {"url": url, "dbtable": db_table, **(properties or {})}
    if split:
        options |= {"partitionColumn": split.column, "lowerBound": str(split.lower),
                    "upperBound": str(split.upper), "numPartitions": str(split.parts)}
    return options


def read_jdbc_table(spark: SparkSession, url: str, table: str, db_table: str | None = None,
                    properties: Mapping[str, str] | None = None, split: JdbcSplit | None = None) -> DataFrame:
    """Read one source table over JDBC; filters and projections push into the database.

    Without `split` one task reads the whole table.
    """
    options = jdbc_options(url, db_table or table, properties, split)
    return conform(spark.read.format("jdbc").options(**options).load(), table)


@dataclass(frozen=True)
class SourceTables:
    """The four conformed source tables of one grading run."""

    results: DataFrame
    activities: DataFrame
    activity_groups: DataFrame
    anomalies: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def read_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> SourceTables:
    """Read and conform the four source tables from one folder."""
    return SourceTables(**{t: read_table(spark, location, t, fmt, options) for t in TABLE_NAMES})


def read_jdbc_tables(spark: SparkSession, url: str, table_names: Mapping[str, str] | None = None,
                     properties: Mapping[str, str] | None = None,
                     splits: Mapping[str, JdbcSplit] | None = None) -> SourceTables:
    """Read the four source tables from a database.

    `table_names` maps our table names to the database's, and `splits` to how
    each large table is read in parallel.
    """
    names, splits = table_names or {}, splits or {}
    return SourceTables(
        **{t: read_jdbc_table(spark, url, t, names.get(t, t), properties, splits.get(t)) for t in TABLE_NAMES}
    )


def input_row_counts(tables: SourceTables) -> DataFrame:
    """One row per source table with its row count, repeats and nulls included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
