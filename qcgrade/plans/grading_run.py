"""One grading run: every stage of the grading as a lazily built DataFrame.

A `GradingRun` wires the operators together once. Each stage is built on
first use and then shared, so a report that needs memberships, group grades
and final grades plans them from the same DataFrame objects.

The distinct memberships (`member_keys`) feed the profile, the spreading and
the resolution. Each of those branches pushes its own filters into them, so
Spark cannot share their computation within one plan. With `materialize`
(the default) they are therefore written once as a Parquet table in the
session's checkpoint directory, the shared folder the cluster names for
intermediate data: the two large joins behind them run once, and a lost
executor later costs a re-read of that table instead of a rerun of the joins.
The profile counts and the group grades, each a much smaller table with several
readers, are stored in the same way.
Runs that need the memberships for the profile alone store the smaller table of
profile counts instead (`store_profile`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from qcgrade.operators import anomalies as an
from qcgrade.operators import enrich, profile, resolve, skew, spread
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy
from qcgrade.sources.readers import SourceTables, read_tables
from qcgrade.sources.sinks import checkpoint_base, stored


def materialized(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the checkpoint directory and read back.

    Without a checkpoint directory `df` is returned unchanged.
    """
    return stored(df, name) if checkpoint_base(df.sparkSession) else df


class GradingRun:
    """The stages of grading one snapshot of the four source tables."""

    def __init__(self, tables: SourceTables, policy: GradingPolicy = DEFAULT_POLICY,
                 materialize: bool = True, store_profile: bool = False):
        self.tables = tables
        self.policy = policy
        self.materialize = materialize
        self.store_profile = store_profile

    @classmethod
    def from_location(cls, spark: SparkSession, location: str,
                      policy: GradingPolicy = DEFAULT_POLICY, materialize: bool = True,
                      store_profile: bool = False) -> "GradingRun":
        return cls(read_tables(spark, location), policy, materialize, store_profile)

    # -- inputs and memberships ------------------------------------------
    @cached_property
    def pending(self) -> DataFrame:
        return enrich.pending_results(self.tables.results, self.policy)

    @cached_property
    def res_act(self) -> DataFrame:
        return enrich.results_with_activity(self.pending, self.tables.activities)

    @cached_property
    def members(self) -> DataFrame:
        return enrich.memberships(self.res_act, self.tables.activity_groups, self.policy)

    @cached_property
    def member_keys(self) -> DataFrame:
        keys = enrich.membership_keys(self.res_act, self.tables.activity_groups, self.policy)
        return materialized(keys, "member_keys") if self.materialize else keys

    @cached_property
    def member_rows(self) -> DataFrame:
        """The memberships read from `member_keys`, repeated junction rows repeated.

        Reports read these instead of joining results, activities and groups again.
        """
        copies = self.member_keys.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("mn").cast("int"))))
        return copies.select(*enrich.MEMBERSHIP_COLUMNS)

    @cached_property
    def member_key_rows(self) -> int:
        """Rows of the distinct memberships (from Parquet metadata once materialised)."""
        return self.member_keys.count()

    @cached_property
    def hot_group_keys(self) -> list:
        """Group keys with at least `policy.hot_key_rows` memberships.

        Few keys can be hot in a table with fewer rows than that, and the row
        count of the materialised table comes from Parquet metadata, so small
        runs skip the search. The profile counts hold the memberships of each key.
        """
        threshold = self.policy.hot_key_rows
        if self.member_key_rows < threshold:
            return []
        return skew.find_hot_keys(self.stats, profile.GROUP_KEY, threshold, rows="n_rows")

    @cached_property
    def hot_groups(self) -> list:
        """Activity groups with at least `policy.hot_key_rows` memberships over all characteristics."""
        threshold = self.policy.hot_key_rows
        if self.member_key_rows < threshold:
            return []
        return skew.find_hot_keys(self.stats, ["ActGrpID"], threshold, rows="n_rows")

    @cached_property
    def qc(self) -> DataFrame:
        return enrich.qc_samples(self.members, self.policy)

    # -- profile and group grades ---------------------------------------
    @cached_property
    def stats(self) -> DataFrame:
        counts = profile.membership_stats(self.member_keys, self.policy)
        return materialized(counts, "profile_counts") if self.materialize or self.store_profile else counts

    @cached_property
    def hot_profile_keys(self) -> tuple[list, list]:
        """Group keys and submission keys with at least `policy.hot_key_rows` profile rows.

        Searched only where the stored profile counts show that there can be that many.
        """
        threshold = self.policy.hot_key_rows
        if not (self.materialize or self.store_profile):
            return [], []
        if self.stats.count() < threshold:
            return [], []
        keyed = profile.with_submission_key(self.stats)
        return (skew.find_hot_keys(self.stats, profile.GROUP_KEY, threshold),
                skew.find_hot_keys(keyed, profile.SUBMISSION_JOIN, threshold))

    @cached_property
    def profile(self) -> DataFrame:
        return profile.qc_profile(self.stats, *self.hot_profile_keys)

    @cached_property
    def grades(self) -> DataFrame:
        grades = profile.grade_groups(self.profile, self.policy)
        return materialized(grades, "group_grades") if self.materialize else grades

    @cached_property
    def mixed(self) -> DataFrame:
        return profile.mixed_groups(self.grades, self.policy)

    # -- spreading ---------------------------------------------------------
    @cached_property
    def timeline_keys(self) -> DataFrame:
        return spread.mixed_timeline_keys(self.member_keys, self.mixed, self.policy, self.hot_group_keys)

    @cached_property
    def timeline(self) -> DataFrame:
        return spread.mixed_timeline(self.timeline_keys)

    @cached_property
    def ordered_duplicates(self) -> DataFrame:
        return spread.ordered_duplicates(self.timeline_keys)

    @cached_property
    def validity(self) -> DataFrame:
        return spread.qc_validity(self.ordered_duplicates, self.policy)

    @cached_property
    def thresholds(self) -> DataFrame:
        return spread.spread_thresholds(self.timeline_keys, self.ordered_duplicates, self.policy)

    @cached_property
    def spread(self) -> DataFrame:
        return spread.spread_grades(self.timeline_keys, self.thresholds, self.hot_group_keys)

    # -- resolution ----------------------------------------------------------
    @cached_property
    def assigned(self) -> DataFrame:
        return resolve.assign_group_grades(self.member_keys, self.grades, self.hot_group_keys)

    @cached_property
    def k(self) -> DataFrame:
        return resolve.membership_counts(self.member_keys)

    @cached_property
    def resolution(self) -> DataFrame:
        return resolve.resolution_inputs(self.member_keys, self.grades, self.thresholds, self.hot_group_keys)

    def use_memberships(self, member_keys: DataFrame, stats: DataFrame, results: DataFrame) -> None:
        """Grade from stored memberships and their profile counts, and resolve only the given ResultIDs."""
        self.member_keys, self.stats = member_keys, stats
        self.resolution = resolve.resolution_inputs(member_keys.join(results, "ResultID", "left_semi"), self.grades,
                                                    self.thresholds, self.hot_group_keys)

    def store_timeline(self) -> None:
        """Store the memberships of mixed groups, for callers that read several stages behind them."""
        self.timeline_keys = materialized(self.timeline_keys, "timeline")

    def store_resolution(self) -> None:
        """Store what grades are resolved from, for callers that read several stages behind it."""
        self.resolution = materialized(self.resolution, "resolution")

    @cached_property
    def candidates(self) -> DataFrame:
        return resolve.candidate_grades(self.resolution)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve.resolve_conflicts(self.resolution)

    @cached_property
    def preliminary(self) -> DataFrame:
        resolved = resolve.resolve_conflicts(self.resolution, keep=enrich.ACTIVITY_COLUMNS)
        return resolve.preliminary_grades(self.pending, resolved)

    @cached_property
    def preliminary_carried(self) -> DataFrame:
        """Preliminary grades that also keep the stored DQL and the number of memberships, for reports."""
        resolved = resolve.resolve_conflicts(self.resolution, keep=[*enrich.ACTIVITY_COLUMNS, "k"])
        return resolve.preliminary_grades(self.pending, resolved, carry=("StoredDQL", "k"))

    # -- anomalies and the review table ------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return an.classify_anomalies(self.tables.anomalies, self.policy)

    @cached_property
    def anomaly_counts(self) -> DataFrame:
        return an.anomaly_counts(self.pending, self.classified)

    @cached_property
    def graded(self) -> DataFrame:
        """Review rows that also carry SubID, ActivityType, k and the stored DQL."""
        return an.graded_results(self.preliminary_carried, self.classified, self.policy)

    @cached_property
    def review(self) -> DataFrame:
        return self.graded.select(*an.REVIEW_COLUMNS)

    @cached_property
    def final(self) -> DataFrame:
        """ResultID and final grade of every review row.

        Grades don't depend on the other columns of a result, so the results aren't read for them.
        """
        return an.graded_results(self.resolved, self.classified, self.policy).select("ResultID", "final_DQL")
