"""Lets Python workers import the package from wherever the tests run."""

import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def importable_on_workers(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root
