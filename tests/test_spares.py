"""Spare-part reports, locations and capacity outlooks against rows worked out by hand, and
laws that hold over whole tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from capstan.plans import bom, equipment, forecast, spares
from capstan.sources.tables import DECLARED_SCHEMAS, read_table
from tests.conftest import data_dir, rows_of_spark

PARTS = "equnr string, bill_of_material string, bom_item_node_number string, material string, " \
        "installed_qty decimal(13,3)"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_locations_keep_equipment_without_address(spark):
    master = spark.createDataFrame([("A", "L1"), ("B", "L2"), ("C", "L9"), ("D", None)],
                                   "equnr string, iloa_key string")
    iloa = spark.createDataFrame([("L1", "", "7"), ("L2", "o", None)],
                                 "iloan string, aufnr string, adrnr string")
    names = ["city1", "name1", "name2", "post_code1", "sort1", "street", "str_suppl1", "title"]
    adrc = spark.createDataFrame([("7", "", "SWE"), ("7", "", "SWE"), ("7", "I", "XXX")],
                                 "addrnumber string, nation string, country string")
    adrc = adrc.withColumns({n: F.lit(n) for n in names}).withColumn(
        "city1", F.concat("nation", F.lit("x")))
    t005t = spark.createDataFrame([("SWE", "E", "Sweden"), ("SWE", "D", "Schweden")],
                                  "land1 string, spras string, landx string")
    got = equipment.equipment_locations(master, iloa, adrc, t005t)
    assert _rows(got.select("equnr", "aufnr", "address_key", "t_key", "city1", "landx", "spras")) == [
        ("A", "", "7", "SWE", "x", "Sweden", "E"), ("A", "", "7", "XXX", "Ix", None, None),
        ("B", "o", None, None, None, None, None), ("C", None, None, None, None, None, None),
        ("D", None, None, None, None, None, None)]


def test_material_texts(spark):
    makt = spark.createDataFrame(
        [("M1", "E", " Bolt ", "00000000"), ("M1", "D", "Bolzen", "20240101"),
         ("M1", "E", " Bolt ", "00000000"), ("M2", "D", "Mutter", None), ("M3", "E", None, None)],
        "matnr string, spras string, maktx string, mstdv string")
    items = spark.createDataFrame([("M1",), ("M1",), ("M2",), ("M3",), (None,)], "material string")
    assert _rows(spares.bom_item_texts(items, makt)) == [
        ("M1", " Bolt ", "20240101"), ("M1", " Bolt ", "20240101"), ("M2", None, None),
        ("M3", None, None), (None, None, None)]


def test_recommended_spares_are_added_once_and_priced_per_currency(spark):
    items = spark.createDataFrame(
        [("A", "B1", "1", "M1", "wear", 2.0, "K1"), ("A", "B1", "1", "M1", "wear", 2.0, "K2"),
         ("A2", "B1", "1", "M1", "wear", 3.0, "K1"), ("A", "B1", "2", "M2", None, 1.0, None),
         ("A", "B1", "3", "M3", "wear", None, None)],
        "equnr string, bill_of_material string, bom_item_node_number string, material string, "
        "attribute string, spc_qty_recommended double, condition_key string")
    structure = spark.createDataFrame([("A", "T"), ("A2", "T")], "equip_limiter string, level1 string")
    prices = spark.createDataFrame(
        [("M1", "1100", "EUR", 4.0), ("M1", "1100", "EUR", 5.0), ("M1", "1100", "SEK", 50.0),
         ("M1", "2800", "USD", 9.0), ("M2", "1100", "EUR", None)],
        "matnr string, vkorg string, konwa string, kbetr double"
    ).withColumn("kbetr", F.col("kbetr").cast("decimal(11,2)"))
    makt = spark.createDataFrame([("M1", "E", "Bolt", None)],
                                 "matnr string, spras string, maktx string, mstdv string")
    assert _rows(spares.recommended_spares_list(items, structure, prices, makt)) == [
        ("T", "wear", "M1", "Bolt", 5.0, "EUR", Decimal("5.00"), 25.0),
        ("T", "wear", "M1", "Bolt", 5.0, "SEK", Decimal("50.00"), 250.0),
        ("T", None, "M2", None, 1.0, None, None, None)]


def test_changes_of_parts(spark):
    one, two = Decimal("1.000"), Decimal("2.000")
    before = [("A", "B", "same", "M", None), ("A", "B", "more", "M", one), ("A", "B", "gone", "M", one),
              ("A", "B", "tie", "M", one)]
    after = [("A", "B", "same", "M", None), ("A", "B", "more", "M", two), ("A", "B", "new", "M", None),
             ("A", "B", "tie", "M", one), ("A", "B", "tie", "N", one)]
    got = spares.bom_changes(spark.createDataFrame(before, PARTS), spark.createDataFrame(after, PARTS))
    assert _rows(got.drop("equnr", "bill_of_material")) == sorted([
        ("gone", "M", one, "before", "removed"), ("more", "M", one, "before", "changed"),
        ("more", "M", two, "after", "changed"), ("new", "M", None, "after", "added"),
        ("tie", "N", one, "after", "changed")], key=str)


def test_change_report_turns_the_old_parts_into_the_new(spark):
    sp = bom.SpareParts(spark, data_dir("odd"))
    links = sp.eqst.select("equnr", "stlnr", F.col("stlnr").alias("bill_of_material")).distinct()
    moment = F.lit(spares.CHANGES_SINCE).cast("timestamp_ntz")
    old, new = (spares.live_parts(links, *tables) for tables in (
        [t.filter(F.col("recordstamp") < moment) for t in (sp.stpo, sp.stas)], (sp.stpo, sp.stas)))
    report = spares.bom_change_report(links, sp.stpo, sp.stas)
    part = old.columns
    removed, added = (set(map(tuple, report.filter(F.col("side") == side).select(*part).collect()))
                      for side in ("before", "after"))
    old, new = set(map(tuple, old.collect())), set(map(tuple, new.collect()))
    assert removed <= old and not added & old and (old - removed) | added == new


def test_boms_with_equal_content(spark):
    def item(bom_number, node, material, quantity, unit="ST", position="1"):
        return ("E", bom_number, node, "01", "", material, "L", position,
                None if quantity is None else Decimal(quantity), unit, "", "", "", None)

    stpo = [item("B1", "1", "M", 1), item("B1", "2", "M", 1), item("B1", "3", "N", None),
            item("B2", "7", "N", None), item("B2", "8", "M", 1), item("B2", "9", "M", 1, position="2"),
            item("B3", "1", "M", 1), item("B3", "3", "N", None),
            item("B4", "1", "M", 1), item("B4", "2", "N", None), item("B4", "3", "gone", 1),
            item("B5", "1", "gone", 1)]
    stas = [("E", r[1], "01", r[2], "001", "X" if r[5] == "gone" else "", None) for r in stpo]
    got = spares.duplicate_boms(spark.createDataFrame(stpo, DECLARED_SCHEMAS["stpo"]),
                                spark.createDataFrame(stas, DECLARED_SCHEMAS["stas"]))
    assert _rows(got) == [("B1", 3, "B1", 2), ("B2", 3, "B1", 2), ("B3", 2, "B3", 2),
                          ("B4", 2, "B3", 2)]


def test_scenarios_change_the_need_alone(spark):
    history = read_table(spark, data_dir("odd"), "hospital_history")
    got = forecast.forecast_scenarios(history).cache()
    plain = forecast.cap_forecast(forecast.forecast_rows(history), forecast.FORECAST_START)
    assert rows_of_spark(got.filter("scenario = 'unchanged'").drop("scenario")) == rows_of_spark(plain)
    past = [rows_of_spark(got.filter((F.col("scenario") == name) & (F.col("year") < "2023"))
                          .select("country", "year", "number_of_acute_strokes", "hospitals"))
            for name in forecast.SCENARIOS]
    assert past[0] == past[1] == past[2]


def test_regional_outlook(spark):
    history = spark.createDataFrame([("X", "N"), ("X", None), ("X", "S"), ("Y", "N"), ("Z", None)],
                                    "country string, ropu string")
    capped = spark.createDataFrame(
        [("X", "2023", 5.0, 3.0), ("X", "2023", 4.0, 3.0), ("Y", "2023", 1.0, 4.0),
         ("Z", "2023", None, 4.0)],
        "country string, year string, hospitals double, number_of_stroke_centers_needed double")
    assert _rows(forecast.regional_capacity_outlook(history, capped)) == [
        ("N", 2023, 2, 6.0, 7.0, 1, 3.0), ("S", 2023, 1, 5.0, 3.0, 1, 0.0),
        (None, 2023, 1, None, 4.0, 0, 0.0)]
