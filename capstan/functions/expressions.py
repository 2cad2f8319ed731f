"""Column expressions for warehouse-style text codes.

ERP codes arrive as zero-padded text and blanks are ``''`` rather than NULL. These
helpers keep that handling in one place and stay inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_number(c: ColumnOrName) -> Column:
    """Read a code as a whole number (``'023'`` -> 23, ``' 4'`` -> 4); NULL when not numeric."""
    return _col(c).try_cast("decimal(38,0)")


def as_whole_number(c: ColumnOrName) -> Column:
    """A digits-only counter as a bigint (``'001'`` -> 1); NULL otherwise (``'A002'``)."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[0-9]+\s*$"), c.try_cast("bigint"))


def is_blank(c: ColumnOrName) -> Column:
    """True when the text is empty after trimming spaces; NULL stays NULL."""
    return F.trim(_col(c)) == F.lit("")


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL when the text is NULL or blank, else the text unchanged."""
    c = _col(c)
    return F.when(~F.coalesce(is_blank(c), F.lit(True)), c)


def round_half_away(c: ColumnOrName, places: int = 0) -> Column:
    """Round half away from zero (``F.round``; ``F.bround`` would round half to even)."""
    return F.round(_col(c), places)


def round_fitted(c: ColumnOrName) -> Column:
    """Round a fitted value to a whole number, half away from zero.

    The value is first rounded to 6 places: a line fitted to whole numbers can land
    exactly on .5, and floating-point error must not turn that into .4999999.
    """
    return F.round(F.round(_col(c), 6), 0)


def model_family(typbz: ColumnOrName) -> Column:
    """Model family: 'SGT...' -> first 7 characters without spaces; '' stays ''; else 'Other'."""
    t = _col(typbz)
    return (F.when(t.startswith("SGT"), F.left(F.regexp_replace(t, " ", ""), F.lit(7)))
            .when(t == "", F.lit(""))
            .otherwise(F.lit("Other")))


# Characteristic numbers of the spare-part classification and their attribute names.
SPARE_PART_ATTRIBUTES: dict[int, str] = {
    444: "Spare Parts Attribute 1 = Operation Consumables",
    409: "Spare Parts Attribute 2 = Operation Back-up",
    524: "Spare Parts Attribute 3 = Maintenance consumable",
    518: "Spare Parts Attribute 4 = Replacement Parts",
    477: "Spare Parts Attribute 5 = Contingency Parts",
    529: "Spare Parts Attribute 6 = Capital Spares",
    16648: "Spare Parts Attribute 7",
    16649: "Spare Parts Attribute 9",
}


def spare_part_attribute(atinn: ColumnOrName) -> Column:
    """Decode a characteristic code into its attribute name; unknown codes give NULL."""
    number = as_number(atinn)
    expr = None
    for code, name in SPARE_PART_ATTRIBUTES.items():
        expr = (F.when(number == code, F.lit(name)) if expr is None
                else expr.when(number == code, F.lit(name)))
    return expr


def attribute_case_sql(column: str) -> str:
    """The same decode as SQL text, for reference queries."""
    arms = " ".join(f"WHEN TRY_CAST({column} AS DECIMAL(38,0)) = {code} THEN '{name}'"
                    for code, name in SPARE_PART_ATTRIBUTES.items())
    return f"CASE {arms} END"
