"""Report publishing: snapshot tables refreshed from catalog views.

For an initiative, every view ``VW_<initiative>...`` of a database gets a report table
``RPT_...`` holding a snapshot of the view, and a read view ``MV_...`` over that
table. Reports change only when published. Each reload is staged, so a failing view
leaves its report's previous rows readable; the first failure stops the run and later
views are reported as not run. A rerun after a stopped or killed run needs no cleanup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from capstan.operators.tables import quote, reload_table, replace_table, table_exists

NO_MATCH = "View has not been created yet."
STATUS_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType()), T.StructField("report_table", T.StringType()),
    T.StructField("read_view", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType())])
SYNC_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType()), T.StructField("report_table", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("rows_match", T.BooleanType()),
    T.StructField("read_view_ok", T.BooleanType())])


def matching_views(spark: SparkSession, database: str, initiative: str) -> list[str]:
    """Persistent views named ``VW_<initiative>...``: a literal, case-insensitive prefix
    (``_`` is no wildcard), in ascending name order."""
    prefix = f"vw_{initiative}".lower()
    names = [t.name for t in spark.catalog.listTables(database)
             if t.tableType == "VIEW" and not t.isTemporary]
    return sorted(n for n in names if n.lower().startswith(prefix))


def report_names(view: str) -> tuple[str, str]:
    """``VW_x`` -> (``RPT_x``, ``MV_x``), keeping the case style of the view's prefix."""
    rest = view[3:]
    upper = view[:2].isupper()
    return (("RPT_" if upper else "rpt_") + rest, ("MV_" if upper else "mv_") + rest)


def _first_line(err: Exception) -> str:
    text = str(err).strip().splitlines()
    return text[0] if text else type(err).__name__


def publish_report(spark: SparkSession, database: str, view: str) -> int:
    """Reload one report from its view (creating it on first publish) and make sure its
    read view exists. Returns the number of rows written."""
    report, read_view = report_names(view)
    target = f"{database}.{report}"
    source = spark.table(f"{database}.{view}")
    if table_exists(spark, target):
        stored = reload_table(source, target)
    else:
        stored = replace_table(source, target)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quote(f'{database}.{read_view}')} AS "
              f"SELECT * FROM {quote(target)}")
    return stored.count()


def publish_reports(spark: SparkSession, database: str, initiative: str) -> DataFrame:
    """Publish every matching view; one status row per view (or one no-match row)."""
    views = matching_views(spark, database, initiative)
    if not views:
        return spark.createDataFrame([(None, None, None, NO_MATCH, None)], STATUS_SCHEMA)
    rows, failed = [], False
    for view in views:
        report, read_view = report_names(view)
        if failed:
            rows.append((view, report, read_view, "not_run", None))
            continue
        try:
            n = publish_report(spark, database, view)
            rows.append((view, report, read_view, "ok", n))
        except Exception as err:
            failed = True
            rows.append((view, report, read_view, f"error: {_first_line(err)}", None))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def report_sync_status(spark: SparkSession, database: str, initiative: str) -> DataFrame:
    """Whether each published report holds exactly its view's rows (as a multiset) and
    its read view returns the same rows."""
    out = []
    for view in matching_views(spark, database, initiative):
        report, read_view = report_names(view)
        source = spark.table(f"{database}.{view}")
        n = source.count()
        if not table_exists(spark, f"{database}.{report}"):
            out.append((view, report, n, False, False))
            continue
        stored = spark.table(f"{database}.{report}")
        same = (len(stored.columns) == len(source.columns)
                and stored.exceptAll(source.toDF(*stored.columns)).isEmpty()
                and source.toDF(*stored.columns).exceptAll(stored).isEmpty())
        read_ok = table_exists(spark, f"{database}.{read_view}")
        if read_ok:
            reader = spark.table(f"{database}.{read_view}")
            read_ok = reader.exceptAll(stored).isEmpty() and stored.exceptAll(reader).isEmpty()
        out.append((view, report, n, bool(same), bool(read_ok)))
    return spark.createDataFrame(out, SYNC_SCHEMA)


def reload_report_table(source: DataFrame, target: str) -> DataFrame:
    """Fully reload an existing report table from a query, keeping the table's schema."""
    return reload_table(source, target)


