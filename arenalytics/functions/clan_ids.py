"""Clan id parsing: 32 hex digits, plain or hyphenated 8-4-4-4-12, any case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a clan id.
PLAIN_ID = r"^[0-9a-fA-F]{32}\z"
HYPHENATED_ID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_clan_id(c: Column) -> Column:
    """True when ``c`` spells a clan id; NULL text is not an id."""
    return F.coalesce(c.rlike(PLAIN_ID) | c.rlike(HYPHENATED_ID), F.lit(False))


def canonical_clan_id(c: Column) -> Column:
    """The lower-case hyphenated form of a valid id, else NULL."""
    h = F.lower(F.regexp_replace(c, "-", ""))
    parts = [F.substr(h, F.lit(s), F.lit(n)) for s, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]]
    return F.when(is_clan_id(c), F.concat_ws("-", *parts))
