"""Plan checks: work stays in the JVM, filters and column pruning reach the scan, and no window
puts a whole group of households into one task."""

import pytest


def _nodes(plan):
    """Every operator of an executed plan, looking inside adaptive plans and query stages."""
    stack, seen = [plan], []
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        seen.append((name, node))
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            stack.append(node.plan())
            continue
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return seen


def _executed(df):
    df.write.format("noop").mode("overwrite").save()
    return _nodes(df._jdf.queryExecution().executedPlan())


def test_slices_carry_only_sums_that_the_report_uses(spark, sf0001, monkeypatch):
    """Row-weighted seconds are for total rows only, and no person report counts the selection's first slices."""
    from panelreach.plans import persons
    from panelreach.session import materialize

    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(persons, "materialize", noted)
    for total, unused in ((None, {"row_secs", "first_of_all"}), (persons.PER_NODE, {"first_of_all"})):
        plans.clear()
        persons.person_audience(*persons._inputs(spark, sf0001), total=total)
        slices = next(plan for plan in plans if "rf_sum" in plan)
        assert {c for c in ("row_secs", "first_of_all") if c in slices} == {"row_secs", "first_of_all"} - unused
