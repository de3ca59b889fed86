"""Person projection reports: probabilities, viewers per household, co-viewing, medians and person audiences."""

from __future__ import annotations

import contextvars
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.functions import dec4, ratio, whole
from panelreach.operators import households as H
from panelreach.operators import persons as P
from panelreach.operators.reports import append_total, project_labelled
from panelreach.operators.selection import (
    SELECTION,
    by_node,
    keyed_bridge,
    node_keys,
    selected_content,
    whole_selection,
    with_labels,
)
from panelreach.operators.weighted import approx_weighted_median, running_weight, weighted_median
from panelreach.plans.duckdb_sql import BRIDGE, PERSONS_BY_NODE, TUNING_BY_NODE, micro, r4, sum_ex, trunc_long
from panelreach.plans.duckdb_sql import weighted_median as wm_sql
from panelreach.plans.households import _projection_sql
from panelreach.session import materialize
from panelreach.sources.tables import read_table

Nodes = Sequence[str] | None
PER_NODE, DEDUPLICATED = "per_node", "deduplicated"


def _persons(spark: SparkSession, data_dir: str, nodes: Nodes) -> tuple[DataFrame, DataFrame]:
    """Person rows fanned out to the selected nodes, keyed by node key, and the label keys."""
    hierarchy = read_table(spark, data_dir, "hierarchy")
    keys = node_keys(hierarchy, nodes)
    return H.nodes_by_household(read_table(spark, data_dir, "person_viewing"), keyed_bridge(hierarchy, keys, nodes)), keys


def _labelled(build):
    """Run ``build`` on the keyed person rows of a job and put the node labels back on its result."""
    def job(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
        persons, keys = _persons(spark, data_dir, nodes)
        return with_labels(build(persons), keys)
    return job


# ---- per node ---------------------------------------------------------------------------------

def _both(build_a, build_b):
    """Build two DataFrames at once; each may write an intermediate, and Spark runs those jobs side by side."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        a = pool.submit(contextvars.copy_context().run, build_a)
        b = pool.submit(contextvars.copy_context().run, build_b)
        return a.result(), b.result()


def medians(entries: DataFrame, by: str) -> DataFrame:
    """Per ``by``: the weighted medians cvf and vpvh of P.median_entries rows; groups without both give no row.

    Both measures go through one median, grouped by measure.
    """
    found = weighted_median(P.by_measure(entries), [by, "measure"], "value", "hh_weight")
    both = found.groupBy(by).agg(*[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("cvf", "vpvh")])
    return both.where("cvf is not null and vpvh is not null")


def node_medians(persons_by_node: DataFrame, pooled: bool = False) -> DataFrame:
    """Per node: weighted medians of CVF (per household and item) and VPVH (per household).

    pooled: one more row, SELECTION, for all nodes together, in which content counts once for each node that holds it.
    """
    entries = P.median_entries(persons_by_node, pooled=pooled)
    if pooled:
        # Co-viewing entries belong to their node and to the pool; viewers of the pool have no node.
        whole_pool = F.lit(SELECTION).cast("bigint")
        both = F.when(F.col("_level") == P.COVIEWING_LEVEL, F.array("node", whole_pool)).otherwise(F.array(F.coalesce("node", whole_pool)))
        entries = entries.withColumn("node", F.explode(both))
    return medians(entries, "node")


def _viewers(persons: DataFrame) -> DataFrame:
    return P.household_viewers(P.person_probability(persons))


def person_view_probability(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node, household and person: chance of watching at least one item, minutes and household figures."""
    return _labelled(P.person_probability)(spark, data_dir, nodes)


def household_viewers(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node and household: viewers per viewing household, persons, minutes and weight."""
    return _labelled(_viewers)(spark, data_dir, nodes)


def household_coviewing(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node, household and content item: co-viewing factor and household weight."""
    return _labelled(P.household_coviewing)(spark, data_dir, nodes)


def node_median_vpvh(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node: weighted median of viewers per viewing household."""
    return _labelled(lambda p: weighted_median(_viewers(p), ["node"], "vpvh", "hh_weight"))(spark, data_dir, nodes)


def node_median_cvf(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node: weighted median of household co-viewing factors, once per household and item."""
    return _labelled(lambda p: weighted_median(P.household_coviewing(p), ["node"], "cvf", "hh_weight"))(
        spark, data_dir, nodes)


def node_median_cvf_pooled(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node: weighted median of a household CVF pooled over content items."""
    return _labelled(lambda p: weighted_median(P.pooled_coviewing(p), ["node"], "cvf", "hh_weight"))(
        spark, data_dir, nodes)


def approx_node_median_vpvh(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node: a quick weighted median of VPVH within the half-weight bound."""
    return _labelled(lambda p: approx_weighted_median(_viewers(p), ["node"], "vpvh", "hh_weight"))(
        spark, data_dir, nodes)


def running_household_weight(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per node and household: running and half-total weights behind the VPVH median, for audit."""
    weights = _labelled(lambda p: running_weight(_viewers(p).select("node", "hh_id", "vpvh", "hh_weight"),
                                                 ["node"], "vpvh", "hh_id", "hh_weight"))(spark, data_dir, nodes)
    return weights.withColumns({"running_weight": F.col("running_weight").try_cast("decimal(18,4)"),
                                "half_weight": F.col("half_weight").try_cast("decimal(19,5)")})


def weighted_median_household_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content item: weighted median over households of household viewing minutes."""
    per_household = read_table(spark, data_dir, "person_viewing").groupBy("content_id", "hh_id").agg(
        F.max("hh_minutes").alias("hh_minutes"), F.max("hh_weight").alias("hh_weight"))
    return weighted_median(per_household, ["content_id"], "hh_minutes", "hh_weight", out="median_hh_minutes")


# ---- whole selection ----------------------------------------------------------------------------

def selection_persons(person_viewing: DataFrame, hierarchy: DataFrame, nodes: Nodes, keys: DataFrame | None = None,
                      modes: Sequence[str] = (PER_NODE, DEDUPLICATED), copies: int = 1) -> DataFrame:
    """Person rows of the whole selection with their counting mode and node key.

    per_node counts a person row once for every selected node containing its
    content, as the node fan-out does; deduplicated counts it once, without a node.
    """
    parts = []
    for mode in modes:
        if mode == PER_NODE:
            bridge = keyed_bridge(hierarchy, node_keys(hierarchy, nodes) if keys is None else keys, nodes)
            rows = H.nodes_by_household(person_viewing, bridge, copies=copies)
        else:
            rows = H.nodes_by_household(person_viewing, selected_content(hierarchy, nodes), copies=copies).withColumn(
                "node", F.lit(None).cast("bigint"))
        parts.append(rows.withColumn("mode", F.lit(mode)))
    return reduce(DataFrame.unionByName, parts)


def selection_entries(persons: DataFrame) -> DataFrame:
    """Household viewer entries per mode, and co-viewing entries per mode, node and item, from one pass."""
    return P.median_entries(persons, coviewing_keys=("mode", "node"), viewer_keys=("mode",))


def _selection(spark: SparkSession, data_dir: str, nodes: Nodes) -> DataFrame:
    return selection_persons(read_table(spark, data_dir, "person_viewing"), read_table(spark, data_dir, "hierarchy"), nodes)


def selection_household_viewers(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Per counting mode and household: VPVH over the whole selection and the household weight."""
    chances = P.person_probability(_selection(spark, data_dir, nodes), keys=("mode",))
    return P.household_viewers(chances, keys=("mode",)).select("mode", "hh_id", "vpvh", "hh_weight")


def selection_median_vpvh(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """One weighted VPVH median over the selection per counting mode, labelled P1."""
    median = weighted_median(selection_household_viewers(spark, data_dir, nodes), ["mode"], "vpvh", "hh_weight")
    return median.select("mode", F.lit("P1").alias("node"), "vpvh")


def selection_median_cvf(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """One weighted CVF median over the selection per counting mode, labelled P1."""
    coviewing = P.household_coviewing(_selection(spark, data_dir, nodes), keys=("mode", "node"))
    return weighted_median(coviewing, ["mode"], "cvf", "hh_weight").select("mode", F.lit("P1").alias("node"), "cvf")


def selection_running_weight(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Every entry of both selection medians with its running and half-total weight, for audit."""
    hierarchy = read_table(spark, data_dir, "hierarchy")
    keys = node_keys(hierarchy, nodes)
    persons = selection_persons(read_table(spark, data_dir, "person_viewing"), hierarchy, nodes, keys, copies=P.COPIES)
    entries = P.by_measure(selection_entries(persons)).select(
        "mode", "measure", "node", "hh_id", "content_id", "value", "hh_weight")
    weights = running_weight(entries, ["mode", "measure"], "value", "hh_id", "hh_weight")
    labels = keys.select(F.col("node_key").alias("node"), F.col("node").alias("label"))
    return weights.join(labels, "node", "left").select(
        *[F.col("label").alias("node") if c == "node" else F.col(c) for c in weights.columns])


# ---- person audience reports ------------------------------------------------------------------

def person_audience(tuning: DataFrame, person_viewing: DataFrame, hierarchy: DataFrame, nodes: Nodes = None,
                    grain: Sequence[str] = H.INTERVAL, total: str | None = None) -> DataFrame:
    """Household and person audience per node, optionally with selection-total P1 rows.

    Nodes need viewing rows and both medians to appear. total=None adds no
    P1 rows; 'per_node' adds one P1 row per node with viewing, from the
    row-weighted minutes and node reach and the per-node-counted selection
    medians; 'deduplicated' adds one P1 row where each tuning row, content
    item and household counts once.
    """
    if total not in (None, PER_NODE, DEDUPLICATED):
        raise ValueError("total is None, 'per_node' or 'deduplicated'")
    keys = node_keys(hierarchy, nodes)
    bridge = keyed_bridge(hierarchy, keys, nodes)
    if total == DEDUPLICATED:
        # The selection is one more node, so its figures come out of the same pass over each feed.
        bridge = bridge.unionByName(whole_selection(hierarchy, nodes))
    viewing = H.nodes_by_household(tuning, bridge)
    # Sums that no row of the report needs are dropped before the write, so that slices don't carry them through the shuffle.
    unused = ["selection_reach"] if total else ["selection_reach", "row_secs"]
    # One small row per node each, written once: they feed the node rows and the totals.
    totals, factors = _both(
        lambda: materialize(H.node_totals(H.household_slices(viewing, grain), grain).drop(*unused)),
        lambda: materialize(node_medians(H.nodes_by_household(person_viewing, bridge, copies=P.COPIES), pooled=total == PER_NODE)))
    of_nodes, of_selection = F.col("node") != SELECTION, F.col("node") == SELECTION
    projection = H.project(totals.where(of_nodes), "late")
    rows = with_labels(P.apply_person_factors(projection, factors), keys)
    if total is None:
        return rows
    factor = H.selection_factor(
        projection if grain == H.INTERVAL
        else H.node_projection(H.household_slices(viewing, H.INTERVAL), H.INTERVAL, "late").where(of_nodes))
    households = totals.where(of_nodes if total == PER_NODE else of_selection).select(
        whole(ratio("row_secs", F.lit(60.0))).alias("proj_minutes"), "reach")
    p1 = project_labelled(households.crossJoin(factor), "P1", {
        "proj_minutes": "proj_minutes", "proj_households": dec4(F.col("reach") * F.col("factor"))})
    return append_total(rows, P.apply_person_factors(p1, factors.where(of_selection).drop("node"), on=None))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "tuning"), read_table(spark, data_dir, "person_viewing"),
            read_table(spark, data_dir, "hierarchy"))


def person_audience_report(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Household and person audience per selected node, from quarter-hour slices."""
    return person_audience(*_inputs(spark, data_dir), nodes)


def person_audience_content_day_report(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Person audience per node with factors averaged over content-day slices."""
    return person_audience(*_inputs(spark, data_dir), nodes, grain=H.CONTENT_DAY)


def person_audience_total_per_node(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Person audience per node plus one P1 total row per node with viewing."""
    return person_audience(*_inputs(spark, data_dir), nodes, total=PER_NODE)


def person_audience_total_deduplicated(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Person audience per node plus one de-duplicated P1 total row."""
    return person_audience(*_inputs(spark, data_dir), nodes, total=DEDUPLICATED)


def person_audience_by_day(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """The person audience of each node on each broadcast day, to follow a series across its airings.

    Person viewing has no date: it counts on every day on which its content item has tuning. A node's day is
    treated as a node of its own.
    """
    tuning, person_viewing, hierarchy = _inputs(spark, data_dir)
    keys = node_keys(hierarchy, nodes)
    bridge = keyed_bridge(hierarchy, keys, nodes)
    days = tuning.select("content_id", "broadcast_day").distinct()
    viewing, persons = (
        rows.withColumn("node", F.struct("node", "broadcast_day"))
        for rows in (H.nodes_by_household(tuning, bridge), H.nodes_by_household(person_viewing, days, bridge, copies=P.COPIES)))
    totals, by_label = _both(
        lambda: materialize(H.node_totals(H.household_slices(viewing, H.INTERVAL), H.INTERVAL)),
        lambda: node_medians(persons))
    rows = P.apply_person_factors(H.project(totals, "late"), by_label)
    return with_labels(rows.select("node.*", *rows.columns[1:]), keys)


def nodes_without_person_data(spark: SparkSession, data_dir: str, nodes: Nodes = None) -> DataFrame:
    """Selected nodes with tuning but no modelled person viewing, which the person reports drop."""
    hierarchy = read_table(spark, data_dir, "hierarchy")
    keys = node_keys(hierarchy, nodes)
    bridge = keyed_bridge(hierarchy, keys, nodes)
    viewing = H.nodes_by_household(read_table(spark, data_dir, "tuning"), bridge)
    with_persons = by_node(read_table(spark, data_dir, "person_viewing").select("content_id"), bridge)
    missing = (viewing.groupBy("node").agg(F.count(F.lit(1)).alias("tuning_rows"),
                                           F.count_distinct("hh_id").alias("reach"))
               .join(with_persons.select("node").distinct(), "node", "left_anti"))
    return with_labels(missing, keys)


# ---- the same reports in DuckDB SQL, every hierarchy label selected ---------------------------

_PROB = f"""prob AS (SELECT node, hh_id, person_id, 1 - pow(10, {sum_ex('log10_miss')}) AS p,
                        {sum_ex('model_minutes')} AS model_minutes,
                        max(hh_minutes) AS hh_minutes, max(hh_weight) AS hh_weight
                 FROM pv GROUP BY node, hh_id, person_id)"""
_HV = f"""hv AS (SELECT node, hh_id, (sum(CAST(floor((CASE WHEN p = 0 THEN 1 ELSE p END) * 1e15 + 0.5) AS BIGINT)) / 1e15) AS vpvh, count(*) AS persons,
                      {sum_ex('model_minutes')} AS person_minutes, max(hh_minutes) AS hh_minutes,
                      {sum_ex('model_minutes')} / NULLIF(max(hh_minutes), 0) AS minutes_ratio,
                      min(hh_weight) AS hh_weight
               FROM prob GROUP BY node, hh_id)"""
_COV = f"""cov AS (SELECT node, hh_id, content_id, {sum_ex('model_minutes')} / NULLIF(max(hh_minutes), 0) AS cvf,
                        min(hh_weight) AS hh_weight
                 FROM pv GROUP BY node, hh_id, content_id)"""
_SEL_HV = f"""sel_pv AS (SELECT 'per_node' AS mode, * FROM pv
                    UNION ALL
                    SELECT 'deduplicated', p.*, NULL FROM person_viewing p
                    WHERE content_id IN (SELECT content_id FROM hierarchy)),
  sel_prob AS (SELECT mode, hh_id, person_id, 1 - pow(10, {sum_ex('log10_miss')}) AS p, max(hh_weight) AS w
               FROM sel_pv GROUP BY mode, hh_id, person_id),
  sel_hv AS (SELECT mode, hh_id, (sum(CAST(floor((CASE WHEN p = 0 THEN 1 ELSE p END) * 1e15 + 0.5) AS BIGINT)) / 1e15) AS vpvh, min(w) AS hh_weight
             FROM sel_prob GROUP BY mode, hh_id)"""
_SEL_COV = f"""sel_cov AS (SELECT 'per_node' AS mode, cvf, hh_weight FROM cov
                     UNION ALL
                     SELECT 'deduplicated', {sum_ex('model_minutes')} / NULLIF(max(hh_minutes), 0), min(hh_weight)
                     FROM person_viewing WHERE content_id IN (SELECT content_id FROM hierarchy)
                     GROUP BY hh_id, content_id)"""

PERSON_VIEW_PROBABILITY_SQL = f"WITH {BRIDGE}, {PERSONS_BY_NODE}, {_PROB} SELECT * FROM prob"
HOUSEHOLD_VIEWERS_SQL = f"WITH {BRIDGE}, {PERSONS_BY_NODE}, {_PROB}, {_HV} SELECT * FROM hv"
HOUSEHOLD_COVIEWING_SQL = f"WITH {BRIDGE}, {PERSONS_BY_NODE}, {_COV} SELECT * FROM cov"
NODE_MEDIAN_VPVH_SQL = f"WITH {BRIDGE}, {PERSONS_BY_NODE}, {_PROB}, {_HV}, {wm_sql('hv', 'node', 'vpvh', 'hh_weight', 'vpvh')}"
NODE_MEDIAN_CVF_SQL = f"WITH {BRIDGE}, {PERSONS_BY_NODE}, {_COV}, {wm_sql('cov', 'node', 'cvf', 'hh_weight', 'cvf')}"
NODE_MEDIAN_CVF_POOLED_SQL = f"""WITH {BRIDGE}, {PERSONS_BY_NODE},
  item AS (SELECT node, hh_id, content_id, sum({micro('model_minutes')}) AS pm, max(hh_minutes) AS hm,
                  max(hh_weight) AS hw
           FROM pv GROUP BY node, hh_id, content_id),
  pooled AS (SELECT node, hh_id, (sum(pm) / 1e6) / NULLIF({sum_ex('hm')}, 0) AS cvf,
                    min(hw) AS hh_weight FROM item GROUP BY node, hh_id),
  {wm_sql('pooled', 'node', 'cvf', 'hh_weight', 'cvf')}"""
SELECTION_HOUSEHOLD_VIEWERS_SQL = f"WITH {BRIDGE}, {PERSONS_BY_NODE}, {_SEL_HV} SELECT * FROM sel_hv"
SELECTION_MEDIAN_VPVH_SQL = f"""WITH {BRIDGE}, {PERSONS_BY_NODE}, {_SEL_HV}
SELECT mode, 'P1' AS node, vpvh FROM (WITH {wm_sql('sel_hv', 'mode', 'vpvh', 'hh_weight', 'vpvh')})"""
SELECTION_MEDIAN_CVF_SQL = f"""WITH {BRIDGE}, {PERSONS_BY_NODE}, {_COV}, {_SEL_COV}
SELECT mode, 'P1' AS node, cvf FROM (WITH {wm_sql('sel_cov', 'mode', 'cvf', 'hh_weight', 'cvf')})"""
RUNNING_HOUSEHOLD_WEIGHT_SQL = f"""WITH {BRIDGE}, {PERSONS_BY_NODE}, {_PROB}, {_HV}
SELECT node, hh_id, vpvh, hh_weight,
       CAST(sum(coalesce(CAST(hh_weight AS DECIMAL(38,10)), 0)) OVER (
            PARTITION BY node ORDER BY vpvh ASC NULLS FIRST, hh_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS running_weight,
       CAST(CAST(sum(coalesce(CAST(hh_weight AS DECIMAL(38,10)), 0)) OVER (PARTITION BY node) AS DECIMAL(38,4))
            AS DECIMAL(19,5)) * CAST(0.5 AS DECIMAL(2,1)) AS half_weight
FROM hv"""
SELECTION_RUNNING_WEIGHT_SQL = f"""WITH {BRIDGE}, {PERSONS_BY_NODE}, {_COV}, {_SEL_HV},
  entries AS (
    SELECT mode, 'vpvh' AS measure, NULL AS node, hh_id, NULL AS content_id, vpvh AS value, hh_weight FROM sel_hv
    UNION ALL SELECT 'per_node', 'cvf', node, hh_id, content_id, cvf, hh_weight FROM cov
    UNION ALL SELECT 'deduplicated', 'cvf', NULL, hh_id, content_id,
                     {sum_ex('model_minutes')} / NULLIF(max(hh_minutes), 0), min(hh_weight)
              FROM person_viewing WHERE content_id IN (SELECT content_id FROM hierarchy) GROUP BY hh_id, content_id),
  weighed AS (SELECT *, coalesce(CAST(hh_weight AS DECIMAL(28,10)), 0) AS w FROM entries)
SELECT * EXCLUDE (w),
       CAST(sum(w) OVER (PARTITION BY mode, measure ORDER BY value ASC NULLS FIRST, hh_id) AS DECIMAL(38,4)) AS running_weight,
       CAST(CAST(sum(w) OVER (PARTITION BY mode, measure) AS DECIMAL(30,4)) AS DECIMAL(30,5)) * 0.5 AS half_weight
FROM weighed"""
WEIGHTED_MEDIAN_HOUSEHOLD_MINUTES_SQL = f"""WITH
  hh AS (SELECT content_id, hh_id, max(hh_minutes) AS hh_minutes, max(hh_weight) AS hh_weight
         FROM person_viewing GROUP BY content_id, hh_id),
  {wm_sql('hh', 'content_id', 'hh_minutes', 'hh_weight', 'median_hh_minutes')}"""

_MEDIANS = f"""{PERSONS_BY_NODE}, {_PROB}, {_HV}, {_COV},
  m_vpvh AS (WITH {wm_sql('hv', 'node', 'vpvh', 'hh_weight', 'vpvh')}),
  m_cvf AS (WITH {wm_sql('cov', 'node', 'cvf', 'hh_weight', 'cvf')})"""


def _person_report_sql(grain: str) -> str:
    return f"""WITH {_projection_sql(grain)}, {_MEDIANS}
SELECT node, proj_minutes, proj_households, cvf, vpvh,
       {trunc_long('proj_minutes * cvf')} AS person_minutes,
       {trunc_long('CAST(proj_households AS DOUBLE) * vpvh')} AS person_reach
FROM projection JOIN m_cvf USING (node) JOIN m_vpvh USING (node)"""


PERSON_AUDIENCE_REPORT_SQL = _person_report_sql("time_id")
PERSON_AUDIENCE_CONTENT_DAY_REPORT_SQL = _person_report_sql("content_id, broadcast_day")

# A node's day as a node of its own.
PERSON_AUDIENCE_BY_DAY_SQL = f"""SELECT node.label AS node, node.day AS broadcast_day, * EXCLUDE (node) FROM ({
    PERSON_AUDIENCE_REPORT_SQL
    .replace(TUNING_BY_NODE, """v AS (SELECT t.*, {'label': b.node, 'day': t.broadcast_day} AS node
                                      FROM tuning t JOIN bridge b USING (content_id))""")
    .replace(PERSONS_BY_NODE, """pv AS (SELECT p.*, {'label': b.node, 'day': d.broadcast_day} AS node
                                        FROM person_viewing p JOIN bridge b USING (content_id)
                                        JOIN (SELECT DISTINCT content_id, broadcast_day FROM tuning) d USING (content_id))""")
})"""

_TOTAL_PARTS = f"""{_projection_sql('time_id')}, {_MEDIANS}, {_SEL_HV}, {_SEL_COV},
  s_vpvh AS (WITH {wm_sql('sel_hv', 'mode', 'vpvh', 'hh_weight', 'vpvh')}),
  s_cvf AS (WITH {wm_sql('sel_cov', 'mode', 'cvf', 'hh_weight', 'cvf')}),
  f AS (SELECT {r4('CAST(sum(proj_households) AS DOUBLE) / sum(reach)')} AS factor FROM projection),
  node_rows AS (SELECT node, proj_minutes, proj_households, cvf, vpvh FROM projection
                JOIN m_cvf USING (node) JOIN m_vpvh USING (node))"""


def _total_sql(p1_households: str, mode: str) -> str:
    return f"""WITH {_TOTAL_PARTS}, {p1_households},
  p1 AS (SELECT 'P1' AS node, h.proj_minutes, CAST(h.reach * f.factor AS DECIMAL(38,4)) AS proj_households,
                c.cvf, m.vpvh
         FROM h, f, s_cvf c, s_vpvh m WHERE c.mode = '{mode}' AND m.mode = '{mode}'),
  all_rows AS (SELECT * FROM node_rows UNION ALL SELECT * FROM p1)
SELECT node, proj_minutes, proj_households, cvf, vpvh,
       {trunc_long('proj_minutes * cvf')} AS person_minutes,
       {trunc_long('CAST(proj_households AS DOUBLE) * vpvh')} AS person_reach
FROM all_rows"""


PERSON_AUDIENCE_TOTAL_PER_NODE_SQL = _total_sql(
    f"""h AS (SELECT node, {trunc_long(f"{sum_ex('seconds * adj_volume_factor')} / 60")} AS proj_minutes,
                 count(DISTINCT hh_id) AS reach FROM v GROUP BY node)""", "per_node")
PERSON_AUDIENCE_TOTAL_DEDUPLICATED_SQL = _total_sql(
    f"""h AS (SELECT {trunc_long(f"{sum_ex('seconds * adj_volume_factor')} / 60")} AS proj_minutes,
                 count(DISTINCT hh_id) AS reach
          FROM tuning WHERE content_id IN (SELECT content_id FROM hierarchy) HAVING count(*) > 0)""",
    "deduplicated")

NODES_WITHOUT_PERSON_DATA_SQL = f"""WITH {BRIDGE}
SELECT b.node, count(*) AS tuning_rows, count(DISTINCT t.hh_id) AS reach
FROM tuning t JOIN bridge b USING (content_id)
WHERE b.node NOT IN (SELECT DISTINCT b2.node FROM person_viewing p JOIN bridge b2 USING (content_id))
GROUP BY b.node"""
