"""Column expressions shared by the jobs: cleaning, parsing, names, labels and formatting."""

from paddock.functions.columns import (
    clean_double,
    clean_int,
    clean_long,
    concat_name,
    format_gap,
    format_lap_time,
    id_name,
    no_nan,
    parse_instant,
)

__all__ = [
    "clean_double",
    "clean_int",
    "clean_long",
    "concat_name",
    "format_gap",
    "format_lap_time",
    "id_name",
    "no_nan",
    "parse_instant",
]
