"""Building blocks for the DuckDB statements that check the reports.

Each report module keeps its full statement as a top-level constant; these
helpers only spell out the recurring pieces the same way everywhere.
"""

from __future__ import annotations


def r4(x: str, precision: int = 38) -> str:
    """Half-up rounding of a double's shortest decimal form to four places, as Spark's cast does."""
    return f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,4)) AS DECIMAL({precision},4))"


def micro(x: str) -> str:
    """A double as whole millionths, rounded half-up, like functions.micro_units."""
    return f"CAST(floor(({x}) * 1e6 + 0.5) AS BIGINT)"


def sum_ex(x: str) -> str:
    """Order-independent sum of doubles, like functions.fixed_sum."""
    return f"(sum({micro(x)}) / 1e6)"


def avg_ex(x: str) -> str:
    """Mean of the non-NULL values from the fixed-point sum."""
    return f"{sum_ex(x)} / NULLIF(count({x}), 0)"


def units(times: str, factor: str) -> str:
    """times x the mean of a factor's non-NULL values in units of 1e-18, as a whole number."""
    return f"(CAST({times} AS HUGEINT) * sum({micro(factor)}) * 1000000000000 // NULLIF(count({factor}), 0))"


def r4_units(x: str) -> str:
    """A sum of such units as a decimal with four places, rounded half-up; the last few units are noise of the divisions."""
    q = f"(({x} + 50000005000000) // 100000000000000)"
    return f"CAST(CAST({q} // 10000 AS VARCHAR) || '.' || lpad(CAST({q} % 10000 AS VARCHAR), 4, '0') AS DECIMAL(38,4))"


def trunc_long(x: str) -> str:
    return f"CAST(trunc({x}) AS BIGINT)"


# Every label selected; (content_id, node) pairs once.
BRIDGE = "bridge AS (SELECT DISTINCT content_id, node FROM hierarchy)"
TUNING_BY_NODE = "v AS (SELECT t.*, b.node FROM tuning t JOIN bridge b USING (content_id))"
PERSONS_BY_NODE = "pv AS (SELECT p.*, b.node FROM person_viewing p JOIN bridge b USING (content_id))"


def weighted_median(entries: str, group: str, value: str, weight: str, out: str) -> str:
    """Plain-window weighted median: smallest non-NULL value whose r4 running weight exceeds r4(total) / 2."""
    return f"""
  wm_e AS (SELECT {group} AS g, {value} AS v, coalesce(CAST({weight} AS DECIMAL(38,10)), 0) AS w FROM {entries}),
  wm_p AS (SELECT g, v, sum(w) AS w FROM wm_e GROUP BY g, v),
  wm_r AS (SELECT g, v,
                  sum(w) OVER (PARTITION BY g ORDER BY v ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
                  sum(w) OVER (PARTITION BY g) AS tot
           FROM wm_p)
SELECT g AS {group}, min(v) AS {out}
FROM wm_r
WHERE v IS NOT NULL AND 2 * CAST(run AS DECIMAL(38,4)) > CAST(tot AS DECIMAL(38,4))
GROUP BY g"""
