"""BOM item selection: latest counters, live statuses and enrichment cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from capstan.plans import bom as B

STPO = ("stlty string, stlnr string, stlkn string, stpoz string, datuv string, idnrk string, "
        "postp string, posnr string, menge decimal(13,3), meins string, erskz string, "
        "clszu string, potx1 string, recordstamp timestamp_ntz")
STAS = "stlty string, stlnr string, stlal string, stlkn string, stasz string, lkenz string"


def _item(node, counter, text="t"):
    return ("E", "B1", node, counter, "20240101", "M1", "L", "0010", None, "ST", "", "007",
            text, None)


def test_latest_counter_keeps_ties_and_compares_as_text(spark):
    rows = [_item("1", "01"), _item("1", "02"), _item("2", "02", "x"), _item("2", "02", "y"),
            _item("2", "02", "y"), _item("3", "9"), _item("3", "10")]
    got = sorted((r.bom_item_node_number, r.internal_counter_stpo, r.item_text)
                 for r in B.latest_bom_items(spark.createDataFrame(rows, STPO)).collect())
    assert got == [("1", "02", "t"), ("2", "02", "x"), ("2", "02", "y"), ("3", "9", "t")]


def test_live_status_reads_counter_as_number_and_drops_deleted(spark):
    rows = [("E", "B1", "01", "1", "9", ""), ("E", "B1", "01", "1", "10", ""),
            ("E", "B1", "01", "2", "001", ""), ("E", "B1", "01", "2", "002", "X"),
            ("E", "B1", "01", "3", "001", ""), ("E", "B1", "01", "3", "002", None),
            ("E", "B1", "01", "4", "A002", ""), ("E", "B1", "02", "1", "001", " ")]
    got = sorted((r.bom_item_node_number, r.alternative_bom, r.internal_counter_stas)
                 for r in B.live_bom_status(spark.createDataFrame(rows, STAS)).collect())
    assert got == [("1", "01", 10), ("1", "02", 1)]


def test_attribute_decode_and_class_type_text_match(spark):
    inob = spark.createDataFrame([("C1", "023", "STPO", "EB1007")], "cuobj string, klart string, obtab string, objek string")
    ausp = spark.createDataFrame(
        [("C1", "0000000444", "001", "023", "", 2.0), ("C1", "999", "001", "023", "", 2.0),
         ("C1", "0000000409", "001", "23", "", 3.0)],
        "objek string, atinn string, atzhl string, klart string, atwrt string, atflv double")
    keys = spark.createDataFrame([("EB1007",)], "stpo_key string")
    got = sorted((r.attribute or "", r.spc_qty_recommended)
                 for r in B.bom_item_attributes(keys, inob, ausp).collect())
    assert got == [("", 2.0), ("Spare Parts Attribute 1 = Operation Consumables", 2.0)]


def test_prices_keep_materials_without_general_amount(spark):
    materials = spark.createDataFrame([("M1",), ("M2",), ("M3",)], "material string")
    a909 = spark.createDataFrame(
        [("V", "PR00", "1100", "M1", "99991231", "20240101", "K1"),
         ("V", "PR00", "1100", "M2", "99991231", "20240101", "K2"),
         ("V", "PR00", "2800", "M3", "99991231", "20240101", "K3"),
         ("V", "PR00", "1100", "M3", "20231231", "20230101", "K4")],
        "kappl string, kschl string, vkorg string, matnr string, datbi string, datab string, knumh string")
    konp = spark.createDataFrame(
        [("K1", "01", "PR00", 12.5, "EUR", ""), ("K2", "01", "PR00", 9.0, "EUR", "0000001234")],
        "knumh string, kopos string, kschl string, kbetr double, konwa string, kunnr string"
    ).withColumn("kbetr", F.col("kbetr").cast("decimal(11,2)"))
    got = {r.material: (r.condition_key, None if r.amount_price is None else float(r.amount_price))
           for r in B.bom_item_prices(materials, a909, konp).collect()}
    assert got == {"M1": ("K1", 12.5), "M2": ("K2", None), "M3": (None, None)}


def test_valuation_in_both_plants_multiplies_rows(spark):
    materials = spark.createDataFrame([("M1",)], "material string")
    mbew = spark.createDataFrame(
        [("M1", "1100", "", "S", 1.0, 1.0, None, None, "20240101"),
         ("M1", "2800", "", "S", 2.0, 2.0, None, None, "20240101"),
         ("M1", "3100", "", "S", 3.0, 3.0, None, None, "20240101"),
         ("M1", "1100", "NEW", "S", 4.0, 4.0, None, None, "20240101")],
        "matnr string, bwkey string, bwtar string, vprsv string, stprs double, verpr double, "
        "lplpr double, zplp1 double, laepr string")
    got = sorted(r.plant for r in B.bom_item_valuation(materials, mbew).collect())
    assert got == ["1100", "2800"]
