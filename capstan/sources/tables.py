"""Landing tables: declared schemas and readers.

Every landing table is one Parquet file or folder named ``<table>.parquet`` under a
source folder. The declared schemas below are what the jobs rely on; the ingest job in
:mod:`capstan.sources.landing` enforces them on raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column names and types of the landing tables, as delivered by the source systems.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "hospital_history": _schema(
        ("country", _S), ("ropu", _S), ("lmic", _S), ("population", T.LongType()),
        ("incidence_of_stroke_per_100001", T.DoubleType()),
        ("number_of_patients_per_hospital_per_year", T.DoubleType()),
        ("year", T.IntegerType()), ("hospitals", T.DoubleType())),
    "equz": _schema(
        ("equnr", _S), ("datbi", _S), ("eqlfn", _S), ("datab", _S), ("iwerk", _S),
        ("iloan", _S), ("hequi", _S), ("tidnr", _S), ("recordstamp", _TS)),
    "eqkt": _schema(("equnr", _S), ("spras", _S), ("eqktx", _S)),
    "equi": _schema(("equnr", _S), ("eqtyp", _S), ("typbz", _S), ("matnr", _S)),
    "eqst": _schema(("equnr", _S), ("werks", _S), ("stlan", _S), ("stlnr", _S),
                    ("stlal", _S)),
    "stpo": _schema(
        ("stlty", _S), ("stlnr", _S), ("stlkn", _S), ("stpoz", _S), ("datuv", _S),
        ("idnrk", _S), ("postp", _S), ("posnr", _S), ("menge", T.DecimalType(13, 3)),
        ("meins", _S), ("erskz", _S), ("clszu", _S), ("potx1", _S), ("recordstamp", _TS)),
    "stas": _schema(
        ("stlty", _S), ("stlnr", _S), ("stlal", _S), ("stlkn", _S), ("stasz", _S),
        ("lkenz", _S), ("recordstamp", _TS)),
    "a909": _schema(
        ("kappl", _S), ("kschl", _S), ("vkorg", _S), ("matnr", _S), ("datbi", _S),
        ("datab", _S), ("knumh", _S)),
    "konp": _schema(
        ("knumh", _S), ("kopos", _S), ("kschl", _S), ("kbetr", T.DecimalType(11, 2)),
        ("konwa", _S), ("kunnr", _S)),
    "inob": _schema(("cuobj", _S), ("klart", _S), ("obtab", _S), ("objek", _S)),
    "ausp": _schema(
        ("objek", _S), ("atinn", _S), ("atzhl", _S), ("klart", _S), ("atwrt", _S),
        ("atflv", T.DoubleType())),
    "mbew": _schema(
        ("matnr", _S), ("bwkey", _S), ("bwtar", _S), ("vprsv", _S),
        ("stprs", T.DecimalType(11, 2)), ("verpr", T.DecimalType(11, 2)),
        ("lplpr", T.DecimalType(11, 2)), ("zplp1", T.DecimalType(11, 2)), ("laepr", _S)),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def qualified_path(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The full URI of a path in any file system that Spark can read, and whether it is a
    folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = system.makeQualified(place)
    return uri.toString(), system.exists(uri) and system.getFileStatus(uri).isDirectory()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder; Parquet column pruning and filter pushdown apply."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]
