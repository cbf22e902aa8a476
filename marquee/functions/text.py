"""Text handling for staged catalogue values.

The source files use the two-character text ``\\N`` as their null marker, store years as
text and may pad numbers with white space or a trailing carriage return.  These helpers
turn such values into typed columns with plain Spark expressions, so they stay inside
whole-stage code generation and never reach Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The source's null marker: a backslash followed by a capital N.
NULL_MARKER = "\\N"

# The five staging tables a landed file can route to.
STAGING_TABLE_NAMES = ("title_basics", "title_akas", "title_ratings", "name_basics", "title_principals")

_SPACE = r"\s"
_SPACE_OR_CONTROL = r"[\s\p{Cntrl}]"
_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_to_null(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """NULL when the value is exactly the null marker; other text, substrings included, is kept."""
    return F.nullif(_col(c), F.lit(marker))


def strip_edges(c: Column | str, controls: bool = False) -> Column:
    """Remove leading and trailing white space (and control characters when asked)."""
    cls = _SPACE_OR_CONTROL if controls else _SPACE
    return F.regexp_replace(_col(c), rf"^{cls}+|{cls}+$", "")


def _parse_whole(c: Column | str, type_name: str, controls: bool) -> Column:
    text = strip_edges(c, controls)
    return F.when(text.rlike(_INT_TEXT), text.try_cast(type_name))


def parse_int(c: Column | str, controls: bool = False) -> Column:
    """Int when the trimmed text is an optional sign and digits within int range, else NULL.

    ``'19.7'``, ``'1e3'``, ``''`` and the null marker all give NULL, independent of the
    session's ANSI setting.
    """
    return _parse_whole(c, "int", controls)


def parse_tinyint(c: Column | str, controls: bool = False) -> Column:
    """Tinyint under the same rule as :func:`parse_int`."""
    return _parse_whole(c, "tinyint", controls)


def parse_decimal(c: Column | str, controls: bool = True) -> Column:
    """Double when the trimmed text is a decimal number such as ``7.3`` or ``1e1``, else NULL."""
    text = strip_edges(c, controls)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def reads_as_nan(c: Column | str) -> Column:
    """True when the text, trimmed, spells NaN in any letter case (``Nancy`` does not)."""
    return F.lower(strip_edges(c)) == F.lit("nan")


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split a delimited text into an array, pieces unchanged and in stored order; NULL stays NULL."""
    return F.split(_col(c), regex_literal(sep), -1)


def normalise_text(c: Column | str) -> Column:
    """Comparison key for names and titles: Unicode NFC, lower case by the Unicode default
    mapping, trimmed, inner runs of white space collapsed to one space.

    Spark has no Unicode normalisation expression, so this one step runs as an
    Arrow-batched pandas function; it is applied only to the name or title column.
    """
    return _normalise_text_udf(_col(c))


@F.pandas_udf(T.StringType())
def _normalise_text_udf(values: pd.Series) -> pd.Series:
    return (values.str.normalize("NFC").str.lower().str.strip()
            .str.replace(r"\s+", " ", regex=True))


def route_table_name(path: Column | str, tables: tuple[str, ...] = STAGING_TABLE_NAMES) -> Column:
    """The staging table a landed file routes to, or NULL.

    The first path segment of the form ``A.B...`` whose ``A_B`` names a staging table wins:
    ``landing/title.basics.tsv/part-0.tsv`` routes to ``title_basics``.  Matching is exact.
    """
    segments = F.split(_col(path), "/")
    names = F.transform(
        segments,
        lambda s: F.concat(F.try_element_at(F.split(s, r"\."), F.lit(1)), F.lit("_"),
                           F.try_element_at(F.split(s, r"\."), F.lit(2))),
    )
    known = F.filter(names, lambda n: n.isin(*tables))
    return F.try_element_at(known, F.lit(1))


def regex_literal(text: str) -> str:
    """``text`` with regular-expression metacharacters escaped."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
