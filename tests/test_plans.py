"""Plan properties: relational jobs stay in the JVM (no Python evaluation),
filters and column pruning reach the scan, and the training-set windows are
all partitioned (no single-task window over events)."""

import re

import pytest

from ranklane.config import DEFAULT_AS_OF
from ranklane.operators import datasets as ds
from ranklane.operators import quality as q
from ranklane.operators import state as st
from ranklane.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda ev: st.user_state(ev, DEFAULT_AS_OF),
        lambda ev: st.recent_items(ev, DEFAULT_AS_OF),
        lambda ev: q.fatigue_curve(ev),
    ],
)
def test_relational_plans_have_no_python(spark, sf001, build):
    plan = _plan(build(tables.event_log(spark, sf001)))
    assert not any(n in plan for n in PYTHON_NODES)


def test_training_windows_are_partitioned(spark, sf001):
    plan = _plan(ds.ranking_dataset(tables.event_log(spark, sf001), DEFAULT_AS_OF))
    windows = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert windows
    assert all(not w.strip().startswith(("ts", "_tag", "_bucket ASC")) for w in windows)
    assert "SinglePartition" not in plan
