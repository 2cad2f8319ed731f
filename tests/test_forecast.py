"""Forecast operators: golden cases and the cap against a plain loop."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators.capacity import cap_series
from capstan.operators.tables import ensure_database, replace_table
from capstan.plans import forecast

HISTORY = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("ropu", T.StringType()),
    T.StructField("lmic", T.StringType()), T.StructField("population", T.LongType()),
    T.StructField("incidence_of_stroke_per_100001", T.DoubleType()),
    T.StructField("number_of_patients_per_hospital_per_year", T.DoubleType()),
    T.StructField("year", T.IntegerType()), T.StructField("hospitals", T.DoubleType())])


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def golden_rows():
    # Areas A-E: reaching the limit, already above it, minimum need with one point,
    # a falling trend, and a NULL rate.
    rows = []
    for c, pop, inc, hs in [("A", 1_000_000, 200.0, [2, 4, 6]), ("B", 1_000_000, 200.0, [12, 13, 14]),
                            ("D", 1_000_000, 200.0, [9, 6, 3]), ("E", 1_000_000, None, [1, 2, 3])]:
        rows += [(c, "EMEA", "No", pop, inc, 200.0, 2020 + i, float(h)) for i, h in enumerate(hs)]
    rows.append(("C", "EMEA", "No", 10_000, 100.0, 200.0, 2022, 3.0))
    return rows


def test_golden_capped_forecast(spark):
    capped = forecast.cap_forecast(forecast.forecast_rows(_history(spark, golden_rows())), 2023)
    got = {(r.country, r.year): r.hospitals for r in capped.collect()}
    assert [got[("A", str(y))] for y in range(2023, 2031)] == [8.0] + [10.0] * 7
    assert [got[("B", str(y))] for y in range(2023, 2031)] == [14.0] * 8
    assert [got[("C", str(y))] for y in range(2023, 2031)] == [3.0] * 8
    assert [got[("D", str(y))] for y in range(2023, 2031)] == [float(v) for v in range(0, -24, -3)]
    assert [got[("E", str(y))] for y in range(2023, 2031)] == [3.0] * 8
    need = {r.country: r.number_of_stroke_centers_needed for r in capped.collect()}
    assert need["A"] == 10.0 and need["C"] == 1.0 and need["E"] is None


def test_required_capacity_zero_patients_gives_null_need(spark):
    rows = [("Z", None, "No", 1000, 100.0, 0.0, 2020, 1.0), ("Z", None, "No", 1000, 100.0, None, 2021, 1.0)]
    out = forecast.required_capacity(_history(spark, rows)).collect()
    assert all(r.number_of_stroke_centers_needed is None for r in out)


def test_period_grid_has_eight_years_per_tuple(spark):
    grid = forecast.forecast_period_grid(_history(spark, golden_rows())).collect()
    assert len(grid) == 5 * 8
    assert {r.year for r in grid} == set(range(2023, 2031))


def test_history_conflicts_counts_null_as_value(spark):
    rows = [("Q", None, "No", 10, 1.0, 1.0, 2020, None), ("Q", None, "No", 10, 1.0, 1.0, 2020, 2.0),
            ("Q", None, "No", 10, 1.0, 1.0, 2020, 2.0), ("R", None, "No", 10, 1.0, 1.0, 2020, 1.0),
            ("R", None, "No", 10, 1.0, 1.0, 2020, 1.0)]
    got = {r.country: r for r in forecast.history_conflicts(_history(spark, rows)).collect()}
    assert (got["Q"].n_rows, got["Q"].n_values, got["Q"].restated) == (3, 2, True)
    assert (got["R"].n_rows, got["R"].n_values, got["R"].restated) == (2, 1, False)


def loop_cap(rows, start):
    """Plain sequential cap: rows are (key, period, value, limit)."""
    out, best = {}, {}
    for i, (k, p, v, lim) in sorted(enumerate(rows), key=lambda t: (t[1][1], t[0])):
        if p < start:
            out[i] = v
        else:
            prev = best.get((k, p - 1))
            if v is not None and lim is not None and v < lim:
                out[i] = v
            elif prev is not None and lim is not None and prev < lim:
                out[i] = lim
            else:
                out[i] = prev
        if out[i] is not None:
            best[(k, p)] = max(best.get((k, p), out[i]), out[i])
    return [out[i] for i in range(len(rows))]


row = st.tuples(st.sampled_from(["a", "b"]), st.integers(2018, 2026),
                st.one_of(st.none(), st.integers(-3, 12).map(float)),
                st.one_of(st.none(), st.sampled_from([1.0, 5.0, 8.0])))


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_cap_matches_plain_loop(spark, rows):
    # The limit is a property of the series in the forecast; make it constant per key.
    limits = {}
    rows = [(k, p, v, limits.setdefault(k, lim)) for k, p, v, lim in rows]
    schema = "k string, p int, v double, lim double, i int"
    df = spark.createDataFrame([(k, p, v, lim, i) for i, (k, p, v, lim) in enumerate(rows)], schema)
    got = {r.i: r.v for r in cap_series(df, ["k"], "p", "v", "lim", 2021).collect()}
    assert [got[i] for i in range(len(rows))] == loop_cap(rows, 2021)


def test_cap_is_idempotent(spark):
    capped = forecast.cap_forecast(forecast.forecast_rows(_history(spark, golden_rows())), 2023)
    again = forecast.cap_forecast(capped, 2023)
    assert sorted(map(tuple, capped.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_pooled_trend_matches_numpy(spark):
    import numpy as np
    rows = [(f"c{i}", None, "No" if i % 2 else "Yes", 1000 + 37 * i, 1.0, 1.0, 2010 + (i % 9),
             float((i * 7) % 11)) for i in range(60)]
    got = {r.lmic: r for r in forecast.pooled_lmic_trend(_history(spark, rows)).collect()}
    for lmic in ("No", "Yes"):
        sub = [r for r in rows if r[2] == lmic]
        x = np.array([[1.0, r[6] - 2016, np.log(r[3])] for r in sub])
        y = np.array([r[7] for r in sub])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert abs(got[lmic].intercept - coef[0]) < 1e-6 * max(1, abs(coef[0]))
        assert abs(got[lmic].year_coef - coef[1]) < 1e-6
        assert abs(got[lmic].log_pop_coef - coef[2]) < 1e-6 * max(1, abs(coef[2]))


def test_area_with_two_income_groups_gets_one_forecast_per_line(spark):
    rows = [("F", None, "No", 1000, 100.0, 10.0, y, float(y - 2015)) for y in (2016, 2017)]
    rows += [("F", None, "Yes", 1100, 100.0, 10.0, y, float(2 * (y - 2017))) for y in (2018, 2019)]
    fc = forecast.forecast_rows(_history(spark, rows)).filter("year = '2023'").collect()
    # Two attribute tuples, each with a forecast from both lines.
    assert len(fc) == 4
    assert sorted(r.hospitals for r in fc) == [8.0, 8.0, 12.0, 12.0]


def test_stored_forecast_is_clustered_by_area(spark):
    """Files of a stored table hold ranges of the leading column that don't overlap."""
    rows = spark.range(200_000).selectExpr("concat('area ', pmod(xxhash64(id), 1000)) country", "id year", "uuid() v")
    ensure_database(spark, "clustered")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = replace_table(rows, "clustered.areas", ("country", "year"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = sorted(map(tuple, stored.groupBy(F.input_file_name().alias("file")).agg(
        F.min("country"), F.max("country")).select("min(country)", "max(country)").collect()))
    assert len(ranges) > 4 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
