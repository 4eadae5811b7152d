"""Lets Spark's Python workers import the package from the repository."""

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True, scope="session")
def importable_workers(spark):
    paths = [ROOT, *spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)]
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in paths if p)
