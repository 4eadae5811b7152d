"""Constants that decide grades, kept in one frozen object.

The values define the grading rules: which activity types are routine or
duplicates, the 10% duplicate
coverage target, the submission fallback, the 100-second offset used when a
duplicate's grade starts to apply, the pool group and the anomaly codes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


# Anomaly types and the review code each maps to, in the order the grading
# job lists them: ambient 99%, submission 95%, submission 90%, station 95%,
# ambient 95%, range checks, below LOQ, water-quality standards.
_ANOMALY_CODES = {
    "Highest99%AmbientValues": "ambient_99",
    "Lowest1%AmbientValues": "ambient_99",
    "Lowest5%SubmValues": "submit_95",
    "Highest95%SubmValues": "submit_95",
    "Lowest10%SubmValues": "submit_90",
    "Highest90%SubmValues": "submit_90",
    "Lowest5%SubmStnValues": "station_95",
    "Highest95%SubmStnValues": "station_95",
    "Lowest5%AmbientValues": "ambient_95",
    "Highest95%AmbientValues": "ambient_95",
    "OutOfRange": "outofrange",
    "OverUpRange": "outofrange",
    "BelowLOQ": "BelowLOQ",
    "ViolatesLessProtectiveWQStandard": "ViolateWQS",
    "ViolatesWQStandard": "ViolateWQS",
}


@dataclass(frozen=True)
class GradingPolicy:
    """Grading constants. The defaults give the standard grading, quirks included."""

    # Routine sample types; every other non-null type is a QC sample.
    routine_types: tuple[str, ...] = ("FM", "FMC", "FMDL", "LSR")
    # Field and lab duplicates, the QC samples that measure precision.
    duplicate_types: tuple[str, ...] = ("QFQMR", "QLQD")
    # The four precision grades, best to worst.
    grades: tuple[str, ...] = ("A", "B", "C", "E")
    # Coverage target: a group passes when 10 * duplicates >= non-duplicates.
    coverage_ratio: int = 10
    # Submission fallback: more than this many duplicates ...
    fallback_min_duplicates: int = 5
    # ... all A or B, and at least numerator/denominator of them A -> grade B.
    fallback_a_share: tuple[int, int] = (9, 10)
    fallback_grade: str = "B"
    fallback_else_grade: str = "E"
    # Seconds added to a duplicate's time when no neighbour bounds its grade.
    applicable_offset_seconds: int = 100
    # Group given to results whose activity belongs to no activity group.
    pool_group: str = "XXXX"
    # Status of the results that are graded, compared ignoring letter case.
    pending_status: str = "Preliminary"
    # Final grade given to results sent to review.
    review_grade: str = "Anom"
    mixed_marker: str = "Mixed"
    # Rows of one group key from which its joins bypass the shuffle (see operators.skew).
    hot_key_rows: int = 1_000_000
    anomaly_codes: Mapping[str, str] = field(
        default_factory=lambda: MappingProxyType(dict(_ANOMALY_CODES))
    )

    @property
    def qc_marker_prefix(self) -> str:
        return "QC "


DEFAULT_POLICY = GradingPolicy()
