"""Stroke-centre capacity forecast.

From yearly history per reporting area: demand (acute strokes) and the number of
stroke centres needed, one least-squares trend per area and income group, a rounded
eight-year projection, and a year-by-year cap of the projection at the centres needed.
The forecast is stored as a table and capped on the stored table.
"""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.functions.expressions import round_fitted, round_half_away
from capstan.operators.capacity import (
    cap_series,
    demand_and_need,
    fit_lines,
    line_value,
    period_grid,
    project_lines,
)
from capstan.operators.tables import ensure_database, replace_table
from capstan.sources.tables import read_table

FORECAST_START = 2023
FORECAST_YEARS = 8
DATABASE = "capacity_forecast"
FORECAST_TABLE = "forecasting"
# The stored forecast is read by area and year.
FORECAST_ORDER = ("country", "year")

TUPLE_COLS = ["country", "lmic", "population", "incidence_of_stroke_per_100001",
              "number_of_patients_per_hospital_per_year"]
FORECAST_COLS = TUPLE_COLS + ["number_of_acute_strokes", "number_of_stroke_centers_needed",
                              "year", "hospitals"]


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hospital_history")


# ---------------------------------------------------------------- composable parts

def required_capacity(history: DataFrame) -> DataFrame:
    """Per input row (repeats kept): unrounded demand and centres needed (at least one)."""
    demand, need = demand_and_need()
    return history.select("country", "lmic", "year", "population",
                          demand.alias("number_of_acute_strokes"),
                          need.alias("number_of_stroke_centers_needed"), "hospitals")


def trend_fit(history: DataFrame) -> DataFrame:
    """Least-squares line of hospitals on year per (country, lmic)."""
    return fit_lines(history, ["country", "lmic"], "year", "hospitals")


def forecast_period_grid(history: DataFrame, start: int = FORECAST_START,
                         n: int = FORECAST_YEARS) -> DataFrame:
    """Each distinct area attribute tuple paired with each forecast year."""
    return period_grid(history, TUPLE_COLS, start, n)


def trend_forecast(history: DataFrame, start: int = FORECAST_START,
                   n: int = FORECAST_YEARS) -> DataFrame:
    """Rounded projection of each (country, lmic) line over the forecast years."""
    return (project_lines(trend_fit(history), start, n, value="hospitals")
            .select("country", "lmic", "year", "hospitals"))


def forecast_rows(history: DataFrame, start: int = FORECAST_START,
                  n: int = FORECAST_YEARS) -> DataFrame:
    """Actual rows plus rounded forecasts, uncapped, in the stored table's layout.

    Forecast rows come from each distinct attribute tuple and forecast year, joined to
    every line fitted for the tuple's country whatever its income group, so an area
    that changed income group gets one forecast per line.
    """
    demand, need = demand_and_need()
    actual = history.select(
        *TUPLE_COLS,
        round_half_away(demand).alias("number_of_acute_strokes"),
        round_half_away(need).alias("number_of_stroke_centers_needed"),
        F.col("year").cast("string").alias("year"),
        F.col("hospitals").cast("double").alias("hospitals"))
    lines = trend_fit(history).select("country", "slope", "intercept")
    projected = (forecast_period_grid(history, start, n)
                 .join(lines, "country", "left")
                 .select(*TUPLE_COLS,
                         round_half_away(demand).alias("number_of_acute_strokes"),
                         round_half_away(need).alias("number_of_stroke_centers_needed"),
                         F.col("year").cast("string").alias("year"),
                         round_fitted(line_value("year")).alias("hospitals")))
    return actual.unionByName(projected)


def cap_forecast(forecast: DataFrame, cap_from: int | None = None) -> DataFrame:
    """Cap the forecast year by year from ``cap_from`` (default: the current year) at
    the rounded number of centres needed, per attribute tuple."""
    if cap_from is None:
        cap_from = datetime.date.today().year
    return cap_series(forecast, TUPLE_COLS, "year", "hospitals",
                      "number_of_stroke_centers_needed", cap_from)


def need_gap(history: DataFrame) -> DataFrame:
    """Shortfall of centres against need per distinct reported row."""
    _, need = demand_and_need()
    rows = history.distinct()
    return rows.select(
        "country", "lmic", "year", need.alias("need"), "hospitals",
        (need - F.col("hospitals")).alias("gap"),
        (F.col("hospitals") >= need).alias("covered"))


def history_conflicts(history: DataFrame) -> DataFrame:
    """Area-years delivered more than once, with row and value counts.

    Distinct rows are counted once per (country, year) after a grouping on all
    columns, which aggregates map-side; NULL compares equal to NULL throughout.
    """
    rows = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (rows.groupBy("country", "year")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"),
                 (F.countDistinct("hospitals")
                  + F.max(F.col("hospitals").isNull().cast("int"))).alias("n_values"))
            .filter(F.col("n_rows") > 1)
            .select("country", "year", F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_values").cast("bigint").alias("n_values"),
                    (F.col("n_distinct") > 1).alias("restated")))


def series_gaps(history: DataFrame) -> DataFrame:
    """Years strictly inside each area's reported span that have no row."""
    present = history.select("country", "year").distinct()
    spans = (history.groupBy("country").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
             .filter(F.col("hi") - F.col("lo") > 1))
    candidates = spans.select(
        "country",
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("missing_year"))
    return candidates.join(
        present, (candidates.country == present.country)
        & (candidates.missing_year == present.year), "left_anti")


def lmic_year_summary(history: DataFrame) -> DataFrame:
    """Per income group and year: areas, total centres, total need and coverage."""
    _, need = demand_and_need()
    rows = history.distinct().withColumn("need", need)
    both = F.col("hospitals").isNotNull() & F.col("need").isNotNull()
    paired_need = F.sum(F.when(both, F.col("need")))
    return (rows.groupBy("lmic", "year")
            .agg(F.countDistinct("country").alias("n_areas"),
                 F.sum("hospitals").alias("total_hospitals"),
                 F.sum("need").alias("total_need"),
                 F.try_divide(F.sum(F.when(both, F.col("hospitals"))),
                              F.when(paired_need != 0, paired_need)).alias("coverage")))


def forecast_backtest(history: DataFrame, last_fit_year: int = 2019,
                      test_years: tuple[int, int] = (2020, 2022)) -> DataFrame:
    """Fit on years up to ``last_fit_year``, score on ``test_years``: mean absolute
    error and bias (prediction minus actual) per (country, lmic)."""
    fit = (trend_fit(history.filter(F.col("year") <= last_fit_year))
           .filter(F.col("slope").isNotNull()))
    test = history.filter(F.col("year").between(*test_years) & F.col("hospitals").isNotNull())
    err = line_value("year") - F.col("hospitals")
    return (test.join(fit, ["country", "lmic"])
            .groupBy("country", "lmic")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias")))


def pooled_lmic_trend(history: DataFrame, year_origin: int = 2016,
                      min_rows: int = 3) -> DataFrame:
    """Per income group, least squares of hospitals on (year - origin) and ln(population).

    The two-regressor fit is solved in closed form from population covariances, which
    Spark aggregates map-side in one pass; there is no per-group gather.
    """
    rows = (history.filter(F.col("hospitals").isNotNull() & F.col("year").isNotNull()
                           & F.col("population").isNotNull() & (F.col("population") > 0))
            .select("lmic", F.col("hospitals").cast("double").alias("y"),
                    (F.col("year") - year_origin).cast("double").alias("x1"),
                    F.log(F.col("population").cast("double")).alias("x2")))
    s = rows.groupBy("lmic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = det > F.lit(1e-9) * F.col("s11") * F.col("s22")
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    return (s.filter((F.col("n_rows") >= min_rows) & unique)
            .withColumn("year_coef", b1).withColumn("log_pop_coef", b2)
            .select("lmic", "n_rows",
                    (F.col("my") - F.col("year_coef") * F.col("m1")
                     - F.col("log_pop_coef") * F.col("m2")).alias("intercept"),
                    "year_coef", "log_pop_coef",
                    F.when(F.col("syy") > 0,
                           (F.col("year_coef") * F.col("s1y")
                            + F.col("log_pop_coef") * F.col("s2y")) / F.col("syy"))
                    .alias("r2")))


def forecast_wide(capped: DataFrame, start: int = FORECAST_START,
                  n: int = FORECAST_YEARS) -> DataFrame:
    """One row per attribute tuple with forecast rows, one column per forecast year.

    A conditional aggregate per year column: one partially aggregated ``groupBy``
    instead of a pivot, since the year list is fixed.
    """
    years = list(range(start, start + n))
    fc = capped.filter(F.col("year").cast("int").between(start, start + n - 1))
    return (fc.groupBy(*TUPLE_COLS)
            .agg(F.max("number_of_stroke_centers_needed").alias("need"),
                 *[F.max(F.when(F.col("year") == str(y), F.col("hospitals"))).alias(f"y{y}")
                   for y in years]))


def need_reached_year(capped: DataFrame, start: int = FORECAST_START,
                      n: int = FORECAST_YEARS) -> DataFrame:
    """Per attribute tuple: the first forecast year in which the capped forecast reaches
    the centres needed (NULL when it never does within the horizon) and the capped
    value in the last forecast year. One partially aggregated ``groupBy``."""
    year = F.col("year").cast("int")
    fc = capped.filter(year.between(start, start + n - 1))
    reached = F.col("hospitals") >= F.col("number_of_stroke_centers_needed")
    return (fc.groupBy(*TUPLE_COLS)
            .agg(F.max("number_of_stroke_centers_needed").alias("need"),
                 F.min(F.when(reached, year)).alias("first_year_reached"),
                 F.max(F.when(year == start + n - 1, F.col("hospitals")))
                 .alias("final_hospitals")))


# Factors on the patients that a centre treats per year.
SCENARIOS = {"smaller centres": 0.75, "unchanged": 1.0, "larger centres": 1.25}


def forecast_scenarios(history: DataFrame, scenarios: dict[str, float] | None = None,
                       cap_from: int = FORECAST_START) -> DataFrame:
    """The capped forecast under each assumption of how many patients a centre treats.

    The trends don't depend on the assumption, but the centres needed, and so the cap, do.
    """
    patients = "number_of_patients_per_hospital_per_year"
    runs = [cap_forecast(forecast_rows(history.withColumn(patients, F.col(patients) * factor)),
                         cap_from).select(F.lit(name).alias("scenario"), *FORECAST_COLS)
            for name, factor in (SCENARIOS if scenarios is None else scenarios).items()]
    return functools.reduce(DataFrame.unionByName, runs)


def regional_capacity_outlook(history: DataFrame, capped: DataFrame) -> DataFrame:
    """Centres, need and shortfall per regional unit and year, over history and forecast.

    Each country counts once a year, with its largest values, in every unit that its history
    names. One country's surplus never offsets another's shortfall.
    """
    per_country = (capped.groupBy("country", F.col("year").cast("int").alias("year"))
                   .agg(F.max("hospitals").alias("centres"),
                        F.max("number_of_stroke_centers_needed").alias("need")))
    units = history.filter(F.col("ropu").isNotNull()).select("country", "ropu").distinct()
    centres, need = F.col("centres"), F.col("need")
    return (per_country.join(units, "country", "left")
            .groupBy("ropu", "year")
            .agg(F.count(F.lit(1)).alias("n_areas"), F.sum(centres).alias("total_centres"),
                 F.sum(need).alias("total_need"),
                 F.count(F.when(centres >= need, 1)).alias("n_covered"),
                 F.coalesce(F.sum(F.when(centres < need, need - centres)), F.lit(0.0))
                 .alias("shortfall")))


# ---------------------------------------------------------------- stored forecast

def forecast_table_name(database: str = DATABASE, table: str = FORECAST_TABLE) -> str:
    return f"{database}.{table}"


def build_forecast_table(history: DataFrame, database: str = DATABASE,
                         table: str = FORECAST_TABLE) -> DataFrame:
    """Store the uncapped forecast, replacing the previous table only on success."""
    ensure_database(history.sparkSession, database)
    return replace_table(forecast_rows(history), forecast_table_name(database, table), FORECAST_ORDER)


def refresh_forecast_cap(spark: SparkSession, database: str = DATABASE,
                         cap_from: int | None = None, table: str = FORECAST_TABLE) -> DataFrame:
    """Cap the stored forecast table in place; the new rows are staged first.

    Capping is idempotent, so running it again changes nothing. Failures are raised
    with a message prefixed ``'Failed:'``.
    """
    name = forecast_table_name(database, table)
    try:
        return replace_table(cap_forecast(spark.table(name), cap_from), name, FORECAST_ORDER)
    except Exception as err:
        raise RuntimeError(f"Failed:{err}") from err


# ---------------------------------------------------------------- jobs

def required_capacity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand and centres needed for every history row, unrounded."""
    return required_capacity(_history(spark, source_dir))


def trend_fit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of hospitals on year per area and income group."""
    return trend_fit(_history(spark, source_dir))


def period_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct area attribute tuple paired with each forecast year."""
    return forecast_period_grid(_history(spark, source_dir))


def trend_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded projection of every area line over the forecast years."""
    return trend_forecast(_history(spark, source_dir))


def forecast_table_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the uncapped forecast table (``forecasting_uncapped``) and return it."""
    return build_forecast_table(_history(spark, source_dir), table="forecasting_uncapped")


def forecast_cap_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a forecast table (``forecasting_refreshed``), then cap it in place from the
    first forecast year."""
    build_forecast_table(_history(spark, source_dir), table="forecasting_refreshed")
    return refresh_forecast_cap(spark, cap_from=FORECAST_START, table="forecasting_refreshed")


def capacity_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full forecast: store, then cap the stored table from the first forecast year."""
    build_forecast_table(_history(spark, source_dir))
    return refresh_forecast_cap(spark, cap_from=FORECAST_START)


def forecast_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped forecast with one column per forecast year, one row per area tuple."""
    return forecast_wide(cap_forecast(forecast_rows(_history(spark, source_dir)),
                                      FORECAST_START))


def need_reached_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First forecast year in which each area's capped forecast reaches its need."""
    return need_reached_year(cap_forecast(forecast_rows(_history(spark, source_dir)),
                                          FORECAST_START))


def forecast_scenarios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The capped forecast for smaller, unchanged and larger centres."""
    return forecast_scenarios(_history(spark, source_dir))


def regional_capacity_outlook_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centres, need and shortfall per regional unit for every reported and forecast year."""
    history = _history(spark, source_dir)
    return regional_capacity_outlook(history, cap_forecast(forecast_rows(history),
                                                           FORECAST_START))


def need_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortfall of centres against need per distinct reported row."""
    return need_gap(_history(spark, source_dir))


def history_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-years delivered more than once, with row and value counts."""
    return history_conflicts(_history(spark, source_dir))


def series_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years missing inside each area's reported span."""
    return series_gaps(_history(spark, source_dir))


def lmic_year_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas, centres, need and coverage per income group and year."""
    return lmic_year_summary(_history(spark, source_dir))


def forecast_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of trends fitted up to 2019 on the years 2020-2022."""
    return forecast_backtest(_history(spark, source_dir))


def pooled_lmic_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fitted model of centres on year and log population per income group."""
    return pooled_lmic_trend(_history(spark, source_dir))




# ---------------------------------------------------------------- order volume forecast

def nation_order_forecast(orders: DataFrame, customer: DataFrame, first: int = 1995,
                          last: int = 2000, horizon: int = FORECAST_YEARS,
                          limit_share: float = 1.5) -> DataFrame:
    """Orders per nation and year, a linear forecast for the following ``horizon`` years,
    capped from the first forecast year at ``limit_share`` times the nation's customers.

    Orders are counted per (customer, year) before joining customers, so the join
    carries one row per customer and year and a customer with a large share of the
    orders is collapsed map-side. The date range is a plain comparison on the order
    date, which Parquet filter pushdown applies at the scan.
    """
    date = F.col("o_orderdate")
    per_customer = (orders
                    .filter((date >= F.lit(f"{first}-01-01").cast("timestamp_ntz"))
                            & (date < F.lit(f"{last + 1}-01-01").cast("timestamp_ntz")))
                    .groupBy("o_custkey", F.year(date).alias("year"))
                    .agg(F.count(F.lit(1)).alias("n")))
    nations = customer.select(F.col("c_custkey").alias("o_custkey"),
                              F.col("c_nationkey").cast("bigint").alias("c_nationkey"))
    series = (per_customer.join(nations, "o_custkey")
              .groupBy("c_nationkey", "year")
              .agg(F.sum("n").cast("double").alias("order_count")))
    limits = (nations.groupBy("c_nationkey")
              .agg(round_half_away(F.lit(limit_share) * F.count(F.lit(1))).cast("double")
                   .alias("cap_limit")))
    projected = project_lines(fit_lines(series, ["c_nationkey"], "year", "order_count"),
                              last + 1, horizon, value="order_count")
    rows = (series.withColumn("is_forecast", F.lit(False))
            .unionByName(projected.select("c_nationkey", "year", "order_count",
                                          F.lit(True).alias("is_forecast")))
            .join(limits, "c_nationkey"))
    capped = cap_series(rows, ["c_nationkey"], "year", "order_count", "cap_limit", last + 1)
    return capped.select("c_nationkey", F.col("year").cast("int").alias("year"),
                         "order_count", "cap_limit", "is_forecast")


def nation_order_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per nation and year with a capped linear forecast."""
    return nation_order_forecast(read_table(spark, source_dir, "orders"),
                                 read_table(spark, source_dir, "customer"))
