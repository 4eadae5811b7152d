"""Physical plan checks: no Python in the hot path, no pairwise products."""

from __future__ import annotations

import re

import pytest

from qcgrade.plans import grading_queries, report_queries

PLANNED = [
    (grading_queries, "final_grades"),
    (grading_queries, "spread_grades"),
    (grading_queries, "qc_validity"),
    (report_queries, "submission_scorecard"),
    (report_queries, "group_grade_rollup"),
    (report_queries, "validate_inputs"),
    (report_queries, "reconcile_counts"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", PLANNED)
def test_no_python_udf_or_pairwise_join(spark, smallest, module, name):
    plan = _plan(getattr(module, name)(spark, smallest))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize("name", ["qc_validity", "final_grades"])
def test_windows_are_partitioned(spark, smallest, name):
    plan = getattr(grading_queries, name)(spark, smallest)._jdf.queryExecution().optimizedPlan().toString()
    specs = re.findall(r"windowspecdefinition\(([^,)]+)", plan)
    assert specs
    for first in specs:
        assert not any(w in first for w in (" ASC", " DESC", "specifiedwindowframe")), first


def test_parquet_scans_prune_columns(spark, smallest):
    plan = _plan(grading_queries.final_grades(spark, smallest))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "Org_RsltComment" in line]
    assert not scans


def test_profile_uses_no_window(spark, smallest):
    plan = grading_queries.qc_profile(spark, smallest)._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition" not in plan


def test_review_table_reads_results_and_memberships_once(spark, smallest):
    plan = grading_queries.final_grades(spark, smallest)._jdf.queryExecution().optimizedPlan().toString()
    read = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum(",RsltQual#" in line for line in read) == 1
    assert sum(",mn#" in line and ",copies#" not in line for line in read) == 1


def test_grades_of_a_result_are_collected_after_the_shuffle(spark, smallest):
    lines = _plan(report_queries.spread_gap_results(spark, smallest)).splitlines()
    shuffled = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning(ResultID#" in line]
    assert shuffled
    assert not [line for line in shuffled if "Aggregate" in line]


def test_membership_reports_take_grades_without_reading_results_again(spark, smallest):
    plan = report_queries.group_grade_rollup(spark, smallest)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Relation [" in line and ",RsltQual#" in line]
