"""String expressions for station ids and request URLs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every Unicode White_Space character at either end of a string.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_space(s: Column | str) -> Column:
    """``s`` without leading and trailing Unicode white space; inner text and case kept."""
    c = F.col(s) if isinstance(s, str) else s
    return F.regexp_replace(c, _EDGE_SPACE, "")


def join_url(base: str, path: Column) -> Column:
    """``base`` and ``path`` joined with exactly one slash."""
    return F.concat(F.lit(base.rstrip("/") + "/"), F.regexp_replace(path, r"^/+", ""))
