"""Text cleaning expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's ``str.isspace`` calls white space (tab, newline,
# no-break space, ideographic space, ...). Spark's ``trim`` removes only the
# ASCII space, so stripping passes this set to ``btrim`` explicitly.
WHITESPACE: str = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_platform(c: Column | str = "platform") -> Column:
    """Strip and upper-case a platform; NULL and unknown spellings are kept."""
    return F.upper(strip(c))


def normalize_country(c: Column | str = "country", default: str = "UNKNOWN") -> Column:
    """Strip a country, keeping its case; NULL or blank becomes ``default``."""
    return F.coalesce(F.nullif(strip(c), F.lit("")), F.lit(default))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | (strip(c) == F.lit(""))
