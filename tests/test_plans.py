"""Physical plans: what runs in Python, which joins and windows appear, what is scanned."""

from __future__ import annotations

import re

import pytest

from barlab.plans import bars as PB
from barlab.plans import features as PF
from barlab.plans import indicators as PI

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")

WINDOW_JOBS = ["sma", "wma", "trima", "willr", "apo", "ppo", "mom", "roc", "rocr", "bop", "cmo",
               "mfi", "ultosc", "bbands", "midpoint", "midprice", "trange", "ad", "obv",
               "aroon", "aroonosc"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_partition_sizes(df) -> list[int]:
    """Number of partition expressions of every Window operator in the physical plan."""
    sizes = []

    def walk(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            walk(node.initialPlan())
            return
        if name == "Window":
            sizes.append(node.partitionSpec().size())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return sizes


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_window_indicators_have_no_python(spark, small_dir, name):
    plan = _plan(getattr(PI, f"run_{name}")(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_window_sizes_are_read_from_the_plan(spark, small_dir):
    assert _window_partition_sizes(PI.run_sma(spark, small_dir))


def test_bar_jobs_prune_the_trade_scan(spark, small_dir):
    plan = _plan(PB.run_weekly_bars(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    trade_scans = [s for s in scans if "seq" in s]
    assert trade_scans and all("venue" not in s and "cond" not in s for s in trade_scans)


def test_feature_tables_read_and_deduplicate_trades_once(spark, small_dir):
    plan = _plan(PF.load_feature_table(spark, small_dir, PF.TREND_INDICATORS))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len([s for s in scans if "seq" in s]) == 1
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*seq#", plan)) == 1


def test_recurrence_pass_reuses_the_window_shuffle(spark, small_dir):
    plan = _plan(PF.load_feature_table(spark, small_dir, ["SMA", "MACD"]))
    lines = plan.splitlines()
    flat = next(i for i, line in enumerate(lines) if "FlatMapGroupsInPandas" in line)
    depth = len(lines[flat]) - len(lines[flat].lstrip(" :+-"))
    below = []
    for line in lines[flat + 1:]:
        d = len(line) - len(line.lstrip(" :+-"))
        if d <= depth:
            break
        below.append(line)
    first_op = next(line.strip(" :+-*()0123456789") for line in below)
    assert not first_op.startswith("Exchange")


def test_quarter_hours_and_days_are_summed_up_without_moving_partial_bars(spark, small_dir):
    plan = _plan(PF.load_feature_table(spark, small_dir, PF.TREND_INDICATORS))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, day#", plan)) == 1
    assert not re.findall(r"Exchange hashpartitioning\([^)]*period#", plan)
