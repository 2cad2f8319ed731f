"""Physical plans: no cross products, no Python evaluation, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from capstan.plans import bom, equipment, forecast, quality, sketches
from tests.conftest import data_dir

JOBS = {
    "capacity_rows": lambda s, d: forecast.forecast_rows(s.read.parquet(f"{d}/hospital_history.parquet")),
    "capped": lambda s, d: forecast.cap_forecast(
        forecast.forecast_rows(s.read.parquet(f"{d}/hospital_history.parquet")), 2023),
    "period_grid": forecast.period_grid_job,
    "nation_order_forecast": forecast.nation_order_forecast_job,
    "equipment_master": equipment.equipment_master_job,
    "latest_bom_items": bom.latest_bom_items_job,
    "live_bom_status": bom.live_bom_status_job,
    "bom_item_prices": bom.bom_item_prices_job,
    "current_price_conditions": bom.current_price_conditions_job,
    "bom_item_versions": bom.bom_item_versions_job,
    "key_duplicates": quality.key_duplicates_job,
    "reference_checks": quality.reference_checks_job,
    "approx_top_materials": sketches.approx_top_materials_job,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cross_products_or_python(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name,pushed", [
    ("latest_bom_items", "EqualTo(stlty,E)"),
    ("live_bom_status", "EqualTo(stlty,E)"),
    ("current_price_conditions", "EqualTo(datbi,99991231)"),
    ("equipment_master", "EqualTo(datbi,99991231)"),
    ("nation_order_forecast", "GreaterThanOrEqual(o_orderdate"),
])
def test_filters_reach_the_scan(spark, name, pushed):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    assert pushed in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(bom.current_price_conditions_job(spark, data_dir("sf0.001")))
    a909_schema = [line for line in text.splitlines() if "ReadSchema" in line and "kappl" in line]
    assert not a909_schema
