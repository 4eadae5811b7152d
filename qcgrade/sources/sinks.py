"""Writing review outputs as CSV folders that are replaced as a whole.

An output location holds versions. A run writes its rows into a new version
folder and, only after Spark has committed every part file, adds a commit
marker naming that version. Readers take the newest committed version, so a
run stopped midway is invisible and a rerun publishes one complete output;
old and new rows never mix. Nothing is deleted: earlier versions stay until
the operator of the output location removes them.

CSV follows the review file's conventions: a header row, null written as
`NA`, empty text as a quoted empty string, doubles without exponent notation
and timestamps with microseconds.

A text that itself reads `NA` looks like a null in the file. Rows are therefore
kept in one subfolder for each set of columns that hold such a text
(`na_text=none` for rows without any), and reading restores the text from it.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

NULL_TEXT = "NA"
NA_TEXT_COLUMNS = "na_text"  # partition column: positions of the columns whose NA is a text
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# DecimalFormat pattern that prints a double's shortest round-trip digits in
# plain notation (up to 340 decimals covers the smallest subnormal).
PLAIN_DOUBLE_PATTERN = "0." + "#" * 340

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TEXT,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TEXT,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_double(col):
    """Text of a double in plain notation that reads back to the same value."""
    return (
        F.when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("Inf"))
        .when(col == float("-inf"), F.lit("-Inf"))
        .otherwise(F.call_function("format_number", col, F.lit(PLAIN_DOUBLE_PATTERN)))
    )


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as plain text; other columns unchanged."""
    cols = [
        plain_double(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def with_na_positions(df: DataFrame) -> DataFrame:
    """`df` with the positions of its text columns that hold the text `NA`, joined by dashes."""
    found = [F.when(F.col(f"`{f.name}`") == NULL_TEXT, F.lit(str(i)))
             for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    positions = F.concat_ws("-", *found) if found else F.lit("")
    return df.withColumn(NA_TEXT_COLUMNS, F.when(positions == "", "none").otherwise(positions))


def with_na_restored(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of `schema`, with the text `NA` where `with_na_positions` found it."""
    positions = F.split(NA_TEXT_COLUMNS, "-")
    return df.select(*[
        F.when(F.array_contains(positions, str(i)), F.lit(NULL_TEXT)).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for i, f in enumerate(schema.fields)
    ])


def new_version_id() -> str:
    """Sortable, unique version name: UTC time then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:12]


def _data_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/data/version={version}"


def _commits_path(location: str) -> str:
    return f"{location.rstrip('/')}/_commits"


def publish_csv(df: DataFrame, location: str, compression: str = "none") -> str:
    """Write `df` as a new committed CSV version under `location`; return the version."""
    spark = df.sparkSession
    version = new_version_id()
    rows = with_na_positions(csv_ready(df))
    rows.write.mode("errorifexists").partitionBy(NA_TEXT_COLUMNS).options(**CSV_WRITE_OPTIONS).csv(
        _data_path(location, version), compression=compression)
    marker = spark.createDataFrame([(version,)], "version string")
    marker.write.mode("errorifexists").json(f"{_commits_path(location)}/{version}")
    return version


def current_version(spark: SparkSession, location: str) -> str | None:
    """Newest committed version under `location`, or None when nothing is committed."""
    try:
        markers = spark.read.schema("version string").option("recursiveFileLookup", "true").json(
            _commits_path(location)
        )
    except Exception as exc:  # a location that has never been published
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = markers.agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]


def read_published_csv(spark: SparkSession, location: str, schema: T.StructType,
                       version: str | None = None) -> DataFrame:
    """Read the newest (or the given) committed CSV version with a declared schema."""
    version = version or current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed output under {location}")
    stored_as = T.StructType([*schema.fields, T.StructField(NA_TEXT_COLUMNS, T.StringType())])
    rows = spark.read.schema(stored_as).options(**CSV_READ_OPTIONS).csv(_data_path(location, version))
    return with_na_restored(rows, schema)


def publish_parquet(df: DataFrame, location: str) -> str:
    """Write `df` as a new committed Parquet version under `location`; return the version."""
    spark = df.sparkSession
    version = new_version_id()
    df.write.mode("errorifexists").parquet(_data_path(location, version))
    spark.createDataFrame([(version,)], "version string").write.mode("errorifexists").json(
        f"{_commits_path(location)}/{version}"
    )
    return version


def read_published_parquet(spark: SparkSession, location: str, version: str | None = None) -> DataFrame:
    version = version or current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed output under {location}")
    return spark.read.parquet(_data_path(location, version))


def checkpoint_base(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, or None when none is set."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for `name` under the session's checkpoint directory.

    The checkpoint directory is the shared folder the cluster names for
    intermediate data; jobs that need a scratch output write below it.
    """
    base = checkpoint_base(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) first")
    return f"{base.rstrip('/')}/{name}-{new_version_id()}"


@contextmanager
def shuffle_files_dropped(spark: SparkSession):
    """Within this block, the shuffle files of a query go as soon as it has ended.

    Otherwise they stay until the driver collects its garbage, so the files of many
    queries in a row add up. For queries that are run once, such as those that store a table.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet below the checkpoint directory and read back.

    Unlike `Dataset.checkpoint`, this computes `df` in a single job, and the
    columnar copy lets later readers prune columns and push filters.
    """
    path = work_location(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
