"""Column expressions shared by the catalogue jobs; all are built-in Spark expressions."""

from marquee.functions.text import (
    NULL_MARKER,
    marker_to_null,
    normalise_text,
    parse_decimal,
    parse_int,
    parse_tinyint,
    reads_as_nan,
    route_table_name,
    split_list,
    strip_edges,
)
