"""Column expressions with the null rules that grading relies on.

The grading rules treat a sum over a set that holds one unknown value as
unknown, and treat a comparison with an unknown value as unknown rather
than false. Spark's aggregates skip nulls and CASE WHEN falls through on a
null test, so these helpers spell the rules out.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, functions as F

from qcgrade.policy import GradingPolicy


def count_unless_unknown(pred: Column, known: Column) -> Column:
    """Aggregate: rows where `pred` holds, or null if any row has a null `known`."""
    return F.when(F.count_if(known.isNull()) == 0, F.count_if(pred)).cast("bigint")


def null_aware_max(col: Column) -> Column:
    """Aggregate: greatest value, or null if any value is null."""
    return F.when(F.count_if(col.isNull()) == 0, F.max(col))


def when_known(test: Column, then: Column, otherwise: Column, null_type: str) -> Column:
    """`then` if `test` holds, `otherwise` if it fails, null if `test` is null."""
    return (
        F.when(test.isNull(), F.lit(None).cast(null_type))
        .when(test, then)
        .otherwise(otherwise)
    )


def is_duplicate(activity_type: Column, policy: GradingPolicy) -> Column:
    """True for duplicate types, null for a null type (as a comparison gives)."""
    return activity_type.isin(*policy.duplicate_types)


def is_qc_sample(activity_type: Column, policy: GradingPolicy) -> Column:
    """A QC sample has a non-null type that is not exactly a routine type."""
    return activity_type.isNotNull() & ~activity_type.isin(*policy.routine_types)


def is_pending(status: Column, policy: GradingPolicy) -> Column:
    """Status equal to the pending status ignoring letter case only."""
    return F.lower(status) == policy.pending_status.lower()


def has_own_grade(prec: Column) -> Column:
    """A result keeps its own precision grade when it is neither null nor ''."""
    return prec.isNotNull() & (prec != "")


def anomaly_code(anomaly_type: Column, codes: Mapping[str, str]) -> Column:
    """Exact, case- and space-sensitive mapping of anomaly types to review codes."""
    expr = None
    for code in dict.fromkeys(codes.values()):
        types = [t for t, c in codes.items() if c == code]
        cond = anomaly_type.isin(*types)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def grade_role(activity_type: Column, policy: GradingPolicy) -> Column:
    """Role of an activity type in grading: routine, duplicate, other_qc or unknown."""
    return (
        F.when(activity_type.isNull(), F.lit("unknown"))
        .when(activity_type.isin(*policy.routine_types), F.lit("routine"))
        .when(activity_type.isin(*policy.duplicate_types), F.lit("duplicate"))
        .otherwise(F.lit("other_qc"))
    )


def sampling_time(col: Column) -> Column:
    """Sampling time from text in month/day/year form, as the grading job reads it.

    Only the leading date is used: trailing text (such as a time of day) is
    ignored and the result is midnight of that date; text without a leading
    month/day/year date gives null.
    """
    prefix = F.regexp_extract(col, r"^\s*(\d{1,2}/\d{1,2}/\d{4})", 1)
    return F.try_to_timestamp(F.nullif(prefix, F.lit("")), F.lit("M/d/yyyy")).cast("timestamp_ntz")
