"""Parsing and rendering of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A-?[0-9]+\z"


def timed_line(value: Column | str) -> Column:
    """Parse '<epoch millis> <word>' into ``event_ms``, ``word`` and ``error``.

    The line is split at every single space. The first piece must be a base-10
    integer (optional leading minus) that fits in 64 bits; the second piece is
    the word, kept exactly even when empty; further pieces are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    pieces = F.split(v, " ", -1)
    first = F.get(pieces, 0)
    ms = F.when(first.rlike(_INTEGER), first.try_cast("bigint"))
    error = (F.when(F.size(pieces) < 2, F.lit("no word"))
             .when(ms.isNull(), F.lit("time is not an integer")))
    return F.struct(ms.alias("event_ms"), F.get(pieces, 1).alias("word"), error.alias("error"))


def join_fields(*cols: Column | str, sep: str = ",", null_text: str = "null") -> Column:
    """Unquoted concatenation of fields, with NULL printed as ``null_text``.

    Unlike ``concat_ws``, a NULL field keeps its place in the line.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
             for c in cols]
    return F.concat_ws(sep, *parts)
