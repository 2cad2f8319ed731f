"""Equipment master data and the flattened equipment hierarchy.

The equipment master takes the current usage segment of each equipment in the planning
plants, adds its English short text and restricts it to the allowed equipment
categories. Its parent links form a forest: walked from the roots, each node gets a
path of ``'<equnr> <text>'`` labels, spread over sixteen level columns. Trees whose
root label marks them as spare-part products, with at least three nodes, form the
equipment structure that the bill-of-material products build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.functions.expressions import blank_to_null, is_blank, model_family
from capstan.operators import hierarchy as H
from capstan.operators.components import connected_components
from capstan.session import materialize
from capstan.sources.tables import read_table

OPEN_END = "99991231"
FIRST_SEGMENT = "001"
PLANTS = ("1100", "2800")
# Equipment categories (EQTYP) that belong to the spare-parts scope; '' is uncategorised.
ALLOWED_CATEGORIES = ("M", "C", "S", "G", "K", "E", "I", "Q", "U", "D", "")
ENGLISH = "E"
SEPARATOR = "/"
LEVELS = 16
MIN_TREE_NODES = 3
ROOT_MARKER = "Spare Part Products"
# Root labels containing any of these mark trees that are not in use.
ROOT_EXCLUSIONS = ("wrong", "error", "fel")
MAX_DEPTH = 100


# ---------------------------------------------------------------- building blocks

def current_segments(equz: DataFrame) -> DataFrame:
    """Open-ended segments: the current record of each equipment."""
    return equz.filter(F.col("datbi") == OPEN_END)


def english_texts(eqkt: DataFrame) -> DataFrame:
    return eqkt.filter(F.col("spras") == ENGLISH).select("equnr", "eqktx").distinct()


def allowed_equipment(equi: DataFrame) -> DataFrame:
    return equi.filter(F.col("eqtyp").isin(*ALLOWED_CATEGORIES))


def equipment_master(equz: DataFrame, eqkt: DataFrame, equi: DataFrame) -> DataFrame:
    """Current equipment of the planning plants with text, parent, label and model.

    Inputs are projected and de-duplicated before the joins, so repeated source rows
    never multiply join output; all three joins share the ``equnr`` partitioning.
    """
    current = (current_segments(equz)
               .filter((F.col("eqlfn") == FIRST_SEGMENT) & F.col("iwerk").isin(*PLANTS))
               .select("equnr", "iloan", "tidnr", "hequi", "iwerk").distinct())
    models = allowed_equipment(equi).select("equnr", "typbz", "matnr").distinct()
    joined = current.join(english_texts(eqkt), "equnr", "left").join(models, "equnr")
    return joined.select(
        F.col("equnr").alias("equipment_no"), "equnr",
        F.col("iloan").alias("iloa_key"), F.col("tidnr").alias("hg_kks"),
        blank_to_null("hequi").alias("parent"),
        F.concat(F.col("equnr"), F.lit(" "), F.col("eqktx")).alias("node_desc"),
        F.col("eqktx").alias("equipment_desc"), F.col("iwerk").alias("planning_plant"),
        F.col("typbz").alias("model"), F.col("matnr").alias("material_assembly_no"),
    ).distinct()


def equipment_locations(master: DataFrame, iloa: DataFrame, adrc: DataFrame,
                        t005t: DataFrame) -> DataFrame:
    """The equipment master with each equipment's location, address and English country name.

    Equipment without one of them stays, with NULL in the missing columns. Every version of
    an address counts. The address of each location is found first, from the small tables
    alone, so the equipment is joined once, whatever share of it one address serves.
    """
    countries = t005t.filter(F.col("spras") == ENGLISH).select(
        F.col("land1").alias("country"), "landx", "spras").distinct()
    addresses = adrc.select(
        F.col("addrnumber").alias("address_key"), "country", F.col("country").alias("t_key"),
        "city1", "name1", "name2", "post_code1", "sort1", "street", "str_suppl1", "title").distinct()
    locations = (iloa.select(F.col("iloan").alias("iloa_key"), "aufnr",
                             F.col("adrnr").alias("address_key")).distinct()
                 .join(addresses.join(countries, "country", "left"), "address_key", "left"))
    return (master.join(locations, "iloa_key", "left")
            .select(*master.columns, "aufnr", "address_key", "country", "t_key", "city1", "name1",
                    "name2", "post_code1", "sort1", "street", "str_suppl1", "title", "landx",
                    "spras")
            .distinct())


def hierarchy_nodes(master: DataFrame) -> DataFrame:
    return master.select("equnr", "parent", "node_desc").distinct()


def hierarchy_walk(master: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Root-to-node walk of the master forest, with root, depth, path and lineage."""
    return H.walk_forest(hierarchy_nodes(master), "equnr", "parent", "node_desc",
                         max_depth=max_depth, sep=SEPARATOR)


def hierarchy_paths(walk: DataFrame) -> DataFrame:
    return walk.select("equnr", "parent", F.col(H.ROOT).alias("root_equnr"),
                       F.col(H.DEPTH).cast("int").alias("depth"), H.PATH)


def hierarchy_levels(walk: DataFrame) -> DataFrame:
    return H.level_columns(walk.select("equnr", "node_desc", "parent", H.PATH), n=LEVELS,
                           sep=SEPARATOR)


def qualifies(level1: str = "level1", size: str = "nodes_in_tree"):
    text = F.col(level1)
    excluded = None
    for word in ROOT_EXCLUSIONS:
        hit = text.contains(word)
        excluded = hit if excluded is None else excluded | hit
    return (F.col(size) >= MIN_TREE_NODES) & text.contains(ROOT_MARKER) & ~excluded


def tree_filter(levels: DataFrame) -> DataFrame:
    """Size of each tree (rows sharing level1) and whether it qualifies."""
    return (levels.groupBy("level1").agg(F.count(F.lit(1)).alias("nodes_in_tree"))
            .withColumn("qualifies", F.coalesce(qualifies(), F.lit(False))))


def root_models(eqkt: DataFrame, equi: DataFrame) -> DataFrame:
    """Model and model family per possible root label ``'<equnr> <English text>'``."""
    return (allowed_equipment(equi).join(english_texts(eqkt), "equnr", "left")
            .select(F.concat(F.col("equnr"), F.lit(" "), F.col("eqktx")).alias("level1"),
                    F.col("typbz").alias("level_1_model"),
                    model_family("typbz").alias("top_model"))
            .distinct())


def equipment_structure(walk: DataFrame, eqkt: DataFrame, equi: DataFrame) -> DataFrame:
    """Rows of qualifying trees with path, sixteen levels, tree size and root model."""
    levels = hierarchy_levels(walk)
    sizes = tree_filter(levels).filter("qualifies").drop("qualifies")
    return (levels.join(sizes, "level1")
            .join(root_models(eqkt, equi), "level1", "left")
            .select("equnr", "parent", F.col("node_desc").alias("level"),
                    F.col("equnr").alias("equip_limiter"), H.PATH,
                    *[f"level{i}" for i in range(1, LEVELS + 1)],
                    "nodes_in_tree", "level_1_model", "top_model"))


def structure_from_tables(equz: DataFrame, eqkt: DataFrame, equi: DataFrame) -> DataFrame:
    return equipment_structure(
        hierarchy_walk(equipment_master(equz, eqkt, equi), MAX_DEPTH), eqkt, equi)


def depth_overflow(structure: DataFrame) -> DataFrame:
    """Structure rows whose path has more elements than there are level columns."""
    n = F.size(H.path_parts(H.PATH, SEPARATOR))
    return (structure.withColumn("n_elements", n.cast("int"))
            .filter(F.col("n_elements") > LEVELS)
            .select("equnr", "level1", "level16", "n_elements",
                    (F.col("n_elements") - LEVELS).cast("int").alias("cut_elements")))


def equipment_text_lookup(equz: DataFrame, eqkt: DataFrame) -> DataFrame:
    current = (current_segments(equz)
               .filter((F.col("eqlfn") == FIRST_SEGMENT) & F.col("iwerk").isin(*PLANTS))
               .select("equnr").distinct())
    return current.join(english_texts(eqkt), "equnr", "left")


def equipment_plant_counts(equz: DataFrame, eqkt: DataFrame) -> DataFrame:
    """Per planning plant: current equipment, roots, and equipment with English text."""
    with_text = (eqkt.filter((F.col("spras") == ENGLISH) & F.col("eqktx").isNotNull())
                 .select("equnr").distinct().withColumn("__en", F.lit(1)))
    per_equipment = (current_segments(equz).select("iwerk", "equnr", "hequi").distinct()
                     .join(with_text, "equnr", "left")
                     .groupBy("iwerk", "equnr")
                     .agg(F.max(F.coalesce(is_blank("hequi"), F.lit(True)).cast("int"))
                          .alias("root"),
                          F.max(F.coalesce("__en", F.lit(0))).alias("en")))
    return (per_equipment.groupBy("iwerk")
            .agg(F.count(F.lit(1)).alias("n_equipment"),
                 F.sum("root").cast("bigint").alias("n_roots"),
                 F.sum("en").cast("bigint").alias("n_with_english")))


def equipment_text_issues(eqkt: DataFrame) -> DataFrame:
    """English texts that make odd labels, with the list of issues in a fixed order."""
    t = F.col("eqktx")
    checks = [("null", t.isNull()), ("blank", F.trim(t) == ""),
              ("padded", t.startswith(" ") | t.endswith(" ")),
              ("slash", t.contains(SEPARATOR)), ("non_ascii", t.rlike("[^\\x00-\\x7F]"))]
    issues = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                for n, c in checks]), lambda x: x.isNotNull())
    return (eqkt.filter(F.col("spras") == ENGLISH).distinct()
            .select("equnr", "eqktx", issues.alias("issues"))
            .filter(F.size("issues") > 0))


def equipment_components(equz: DataFrame) -> DataFrame:
    """Connected groups of current equipment linked by parent relations."""
    current = current_segments(equz)
    nodes = current.select("equnr").distinct()
    edges = (current.filter(~F.coalesce(is_blank("hequi"), F.lit(True)))
             .select(F.col("equnr").alias("src"), F.col("hequi").alias("dst"))
             .join(nodes.select(F.col("equnr").alias("dst")), "dst", "left_semi"))
    return connected_components(nodes, edges, id_col="equnr")


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "equz"), read_table(spark, source_dir, "eqkt"),
            read_table(spark, source_dir, "equi"))


def _walk(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy_walk(equipment_master(*_tables(spark, source_dir)))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a product readable by name in the session's SQL as well."""
    df.createOrReplaceTempView(name)
    return df


def equipment_master_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current equipment of the planning plants, published as a session view."""
    return publish_view(equipment_master(*_tables(spark, source_dir)), "equipment_master")


def equipment_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The equipment master with location, postal address and English country name."""
    return equipment_locations(equipment_master(*_tables(spark, source_dir)),
                               read_table(spark, source_dir, "iloa"),
                               read_table(spark, source_dir, "adrc"),
                               read_table(spark, source_dir, "t005t"))


def current_equipment_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open-ended segment of every equipment, repeats once."""
    return current_segments(read_table(spark, source_dir, "equz")).distinct()


def equipment_text_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current equipment of the two plants with their English texts."""
    return equipment_text_lookup(read_table(spark, source_dir, "equz"),
                                 read_table(spark, source_dir, "eqkt"))


def model_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model family of every equipment from its model designation."""
    return read_table(spark, source_dir, "equi").select(
        "equnr", "typbz", model_family("typbz").alias("top_model"))


def hierarchy_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root, depth and label path of every equipment reachable from a root."""
    return hierarchy_paths(_walk(spark, source_dir))


def hierarchy_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reachable equipment's path spread over sixteen level columns."""
    return hierarchy_levels(_walk(spark, source_dir)).drop("node_desc", "parent", H.PATH)


def path_elements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per element of every equipment path, with its position."""
    return H.path_elements(_walk(spark, source_dir), "equnr", sep=SEPARATOR)


def tree_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every equipment tree and whether it is a spare-part tree."""
    return tree_filter(hierarchy_levels(_walk(spark, source_dir)))


def tree_sizes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node count, depth and leaves of every equipment tree."""
    return (H.tree_sizes(_walk(spark, source_dir), "equnr", "parent")
            .withColumnRenamed(H.ROOT, "root_equnr"))


def equipment_structure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened qualifying spare-part trees, published as a session view."""
    return publish_view(structure_from_tables(*_tables(spark, source_dir)),
                        "equipment_structure")


def equipment_depth_overflow_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structure rows deeper than the sixteen level columns."""
    return depth_overflow(structure_from_tables(*_tables(spark, source_dir)))


def descendant_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descendants and subtree height of every reachable equipment."""
    return H.descendant_counts(_walk(spark, source_dir), "equnr")


def unreachable_equipment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment no root reaches, with the reason."""
    nodes = materialize(hierarchy_nodes(equipment_master(*_tables(spark, source_dir))), "nodes")
    return H.unreachable_nodes(nodes.select("equnr", "parent").distinct(), hierarchy_walk(nodes),
                               "equnr", "parent")


def equipment_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of current equipment over parent links."""
    return equipment_components(read_table(spark, source_dir, "equz"))


def equipment_plant_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current equipment, roots and equipment with English text per plant."""
    return equipment_plant_counts(read_table(spark, source_dir, "equz"),
                                  read_table(spark, source_dir, "eqkt"))


def equipment_text_issues_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """English equipment texts that would make odd labels."""
    return equipment_text_issues(read_table(spark, source_dir, "eqkt"))


def part_forest_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared part table walked as a forest: keys below 20 are roots, any other
    part hangs under ``floor((key - 20) / 3)`` when that part exists."""
    part = read_table(spark, source_dir, "part").select("p_partkey")
    keys = part.select(F.col("p_partkey").alias("__k"))
    parent = F.floor((F.col("p_partkey") - 20) / 3).cast("bigint")
    nodes = (part.withColumn("__cand", F.when(F.col("p_partkey") >= 20, parent))
             .join(keys, F.col("__cand") == F.col("__k"), "left")
             .select("p_partkey", F.col("__k").alias("parent_key")))
    walk = H.walk_forest(nodes, "p_partkey", "parent_key",
                         roots=F.col("p_partkey") < 20, max_depth=1 << 30)
    return walk.select("p_partkey", F.col(H.ROOT).alias("root_key"),
                       F.col(H.DEPTH).cast("int").alias("depth"), H.PATH)
