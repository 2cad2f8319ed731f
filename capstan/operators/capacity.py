"""Capacity forecasting operators.

A forecast is built from yearly actuals per series: derive demand and the capacity it
needs, fit one least-squares line per group, project it over a grid of future periods
and cap the projection period by period at the needed capacity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.functions.expressions import round_fitted


def demand_and_need(population: str = "population",
                    rate: str = "incidence_of_stroke_per_100001",
                    throughput: str = "number_of_patients_per_hospital_per_year",
                    per: float = 100000.0, minimum: float = 1.0) -> tuple[Column, Column]:
    """Demand is ``rate / per * population``; need is ``demand / throughput``, raised to
    ``minimum``. Need is NULL when the throughput is NULL or zero."""
    demand = F.col(rate) / F.lit(per) * F.col(population)
    ratio = F.try_divide(demand, F.col(throughput))
    need = F.when(ratio < F.lit(minimum), F.lit(minimum)).otherwise(ratio)
    return demand, need


def required_capacity(df: DataFrame, demand_col: str = "number_of_acute_strokes",
                      need_col: str = "number_of_stroke_centers_needed", **kwargs) -> DataFrame:
    """Add unrounded demand and need columns to every row."""
    demand, need = demand_and_need(**kwargs)
    return df.withColumn(demand_col, demand).withColumn(need_col, need)


def fit_lines(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """One least-squares line of ``y`` on ``x`` per group.

    Pairs with a NULL are skipped and repeated rows count as separate points. Slope and
    intercept are NULL unless the points span two distinct ``x`` values. One aggregate
    with map-side partial aggregation, so a hot group costs no more than any other.
    """
    return (df.groupBy(*keys)
            .agg(F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                 F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                 F.regr_count(F.col(y), F.col(x)).alias("n_points")))


def period_grid(df: DataFrame, cols: Sequence[str], start: int, n: int,
                period: str = "year") -> DataFrame:
    """Every distinct tuple of ``cols`` paired with the ``n`` periods from ``start``.

    The periods are generated per tuple with ``explode(sequence(...))``, so no join
    and no broadcast is needed however many tuples there are.
    """
    return (df.select(*cols).distinct()
            .withColumn(period, F.explode(F.sequence(F.lit(start), F.lit(start + n - 1)))))


def line_value(x: Column | str) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    return F.col("slope") * x + F.col("intercept")


def project_lines(lines: DataFrame, start: int, n: int, period: str = "year",
                  value: str = "forecast") -> DataFrame:
    """Evaluate every line at the ``n`` periods from ``start``, rounded half away from zero."""
    return (lines
            .withColumn(period, F.explode(F.sequence(F.lit(start), F.lit(start + n - 1))))
            .withColumn(value, round_fitted(line_value(period)))
            .drop("slope", "intercept", "n_points"))


def cap_series(df: DataFrame, series: Sequence[str], period: str, value: str, limit: str,
               start: int) -> DataFrame:
    """Cap ``value`` period by period at ``limit`` from period ``start`` on.

    For each series, in increasing period from ``start``, a row keeps its value when it
    is below its limit; otherwise it takes the limit when ``prev`` is below the limit,
    else ``prev``. ``prev`` is the largest already-capped value of the series in the
    previous period, NULL when that period has no row. Comparisons with NULL are false.
    Rows before ``start`` are unchanged.

    The recurrence only needs, per (series, period), the largest kept value, whether any
    row is not kept, and the largest limit among those rows. Those are computed with a
    partially aggregated ``groupBy``; the period-to-period fold then runs per series over
    one entry per period (``aggregate`` over a sorted array), and the resulting ``prev``
    is joined back to the rows. Rows are never gathered per series, so a series holding
    a large share of the rows is handled like any other.
    """
    v, lim, p = F.col(value), F.col(limit), F.col(period)
    kept = F.coalesce(v < lim, F.lit(False))
    per_period = (df.groupBy(*series, period)
                  .agg(F.max(F.when(kept, v)).cast("double").alias("kmax"),
                       F.max(F.when(~kept, F.lit(True))).alias("nonkept"),
                       F.max(F.when(~kept, lim)).cast("double").alias("nkmax"),
                       F.max(v).cast("double").alias("premax")))
    entry = F.struct(p.cast("int").alias("period"), "kmax", "nonkept", "nkmax", "premax")
    prev_expr = "CASE WHEN acc.pp = e.period - 1 THEN acc.pm END"
    fold = f"""
      aggregate(
        array_sort(entries),
        named_struct('pp', CAST(NULL AS INT), 'pm', CAST(NULL AS DOUBLE),
                     'out', CAST(array() AS ARRAY<STRUCT<period: INT, prev: DOUBLE>>)),
        (acc, e) -> named_struct(
          'pp', e.period,
          'pm', CASE WHEN e.period < {int(start)} THEN e.premax
                     ELSE greatest(e.kmax,
                                   CASE WHEN e.nonkept AND ({prev_expr}) IS NOT NULL
                                        THEN greatest({prev_expr}, e.nkmax) END) END,
          'out', array_append(acc.out,
                              named_struct('period', e.period, 'prev', {prev_expr}))),
        acc -> acc.out)
    """
    prevs = (per_period.groupBy(*series).agg(F.collect_list(entry).alias("entries"))
             .select(*series, F.explode(F.expr(fold)).alias("e"))
             .select(*[F.col(s).alias(f"__s_{i}") for i, s in enumerate(series)],
                     F.col("e.period").alias("__period"), F.col("e.prev").alias("__prev")))
    cond = [df[s].eqNullSafe(prevs[f"__s_{i}"]) for i, s in enumerate(series)]
    cond.append(df[period].cast("int") == prevs["__period"])
    joined = df.join(prevs, cond, "left")
    prev = F.col("__prev")
    capped = (F.when(p.cast("int") < F.lit(start), v)
              .when(v < lim, v)
              .when(prev < lim, lim)
              .otherwise(prev))
    out_type = dict(df.dtypes)[value]
    return (joined.withColumn(value, capped.cast(out_type))
            .select(*df.columns))
