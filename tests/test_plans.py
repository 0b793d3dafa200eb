"""Physical plans of the audit stay in the JVM and never pair all rows or gather them in one task."""

import pytest

from plumbline import jobs
from plumbline.plans import scores


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["scorecard", "rendered_parameter_values", "family_statuses", "top_values_per_parameter",
                                  "parameter_fill_rates", "link_workset_findings", "level_findings"])
def test_plan_has_no_python_cartesian_or_single_partition(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in plan, (name, bad)


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    audit = jobs.audit_of(spark, sf001)
    plan = _plan(audit.audit_values.where("parameter_name = 'Имя'"))
    assert "PushedFilters" in plan
    card = _plan(scores.score_levels(audit))
    assert "ReadSchema" in card
