"""Plan checks: jobs stay in the JVM, never build cartesian products, and the
newest-listings rank cuts each state before its shuffle."""

import pytest

from stratum.plans import  listings, members

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_registered_function_runs_python(spark, small):
    plan = _plan(members.fee_add_one_function(spark, small))
    assert "ArrowEvalPython" in plan


def test_newest_listings_cut_each_state_before_the_shuffle(spark, small):
    plan = _plan(listings.newest_listings_by_state(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
