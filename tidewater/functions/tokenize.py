"""Tokenizers for lines of text, as array-valued column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens are runs of ASCII letters, digits and underscore (Java's ASCII \w);
# everything else separates them. Exposed so callers can widen it.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"


def word_tokens(line: Column | str, separator: str = WORD_SEPARATOR) -> Column:
    """Lower-case the whole line, split at separator runs, drop empty pieces.

    'Go, go!' -> [go, go]; 'Café déjà_vu' -> [caf, d, j, _vu]; '' -> [].
    """
    pieces = F.split(F.lower(F.col(line) if isinstance(line, str) else line), separator)
    return F.filter(pieces, lambda t: t != F.lit(""))


def space_tokens(line: Column | str) -> Column:
    """Split at every single space, keeping case and punctuation.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    'a  b ' -> [a, '', b], ' a' -> ['', a], '' -> [''] and ' ' -> [].
    Tabs are not separators.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
