"""Plan checks over every analysis: no Python runs inside a query (Python is
kept to file decoding), and a window without a partition key only ever runs
over aggregated rows, never over the rows of a table."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import cohortlens.plans as plans

# Modules whose entry points write tables (jobs) are checked through the
# analyses they call.
SKIPPED_MODULES = {"jobs"}
AGGREGATES = {"HashAggregate", "SortAggregate", "ObjectHashAggregate"}


def _entry_points():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name in SKIPPED_MODULES:
            continue
        module = importlib.import_module(f"cohortlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name != "survey_wave_load":
                out.append((info.name, name))
    return sorted(out)


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _has_aggregate(node) -> bool:
    return any(n.nodeName() in AGGREGATES for n in _walk(node))


@pytest.mark.parametrize("module,name", _entry_points())
def test_plan_stays_on_the_jvm_and_windows_are_partitioned(spark, sf_tiny, module, name):
    fn = getattr(importlib.import_module(f"cohortlens.plans.{module}"), name)
    plan = fn(spark, sf_tiny)._jdf.queryExecution().sparkPlan()
    for node in _walk(plan):
        kind = node.nodeName()
        assert "Python" not in kind and "InPandas" not in kind and "ArrowEval" not in kind, (name, kind)
        if kind == "Window" and node.partitionSpec().isEmpty():
            assert _has_aggregate(node), f"{name}: unpartitioned window over table rows"


def test_plan_walk_sees_windows_and_python(spark, sf_tiny):
    from pyspark.sql import functions as F

    from cohortlens.plans import doctorate_survey

    plan = doctorate_survey.latest_findings(spark, sf_tiny)._jdf.queryExecution().sparkPlan()
    windows = [n for n in _walk(plan) if n.nodeName() == "Window"]
    assert any(n.partitionSpec().isEmpty() for n in windows)
    udf = F.udf(lambda x: x, "long")
    python = spark.range(3).select(udf("id"))._jdf.queryExecution().sparkPlan()
    assert any("Python" in n.nodeName() for n in _walk(python))
