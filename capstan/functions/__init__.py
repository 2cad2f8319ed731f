"""Column expressions shared by the jobs."""

from capstan.functions.expressions import (
    SPARE_PART_ATTRIBUTES,
    as_number,
    as_whole_number,
    blank_to_null,
    is_blank,
    model_family,
    round_half_away,
    spare_part_attribute,
)

__all__ = [
    "SPARE_PART_ATTRIBUTES", "as_number", "as_whole_number", "blank_to_null", "is_blank",
    "model_family", "round_half_away", "spare_part_attribute",
]
