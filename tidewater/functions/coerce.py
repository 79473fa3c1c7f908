"""Fitting text cells to a target column type.

Two policies mirror the two loaders: ``nullable`` leaves a cell that cannot be
converted unset (NULL) and reports it; ``defaults`` also turns missing cells
(NULL, '' or 'null') into 0 for numbers and the text 'null' for strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
SUPPORTED_TYPES = _INTEGRAL + _FRACTIONAL + (T.StringType, T.BooleanType, T.BinaryType,
                                             T.DateType, T.TimestampType)
MISSING_TEXTS = ("", "null")


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def convert(text: Column, dtype: T.DataType) -> Column:
    """Convert text to ``dtype``; NULL when the text is not a value of that type.

    Integers must be an optionally signed run of decimal digits within range,
    after trimming surrounding white space; other types use Spark's strict
    (ANSI) cast; binary is the UTF-8 encoding of the text.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BinaryType):
        return F.encode(text, "UTF-8")
    stripped = _strip(text)
    if isinstance(dtype, _INTEGRAL):
        return F.when(stripped.rlike(_SIGNED_DIGITS), stripped.try_cast(dtype))
    return stripped.try_cast(dtype)


def is_bad(text: Column, converted: Column) -> Column:
    """A cell is bad when it has text that did not convert."""
    return text.isNotNull() & converted.isNull()


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("null")
    if isinstance(dtype, T.DateType):
        return F.lit(0).cast("timestamp").cast("date")
    if isinstance(dtype, T.TimestampType):
        return F.lit(0).cast("timestamp")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.BinaryType):
        return F.encode(F.lit("null"), "UTF-8")
    return F.lit(0).cast(dtype)


def check_supported(schema: T.StructType) -> None:
    """Reject a target schema with a column type the loaders cannot fill."""
    bad = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields
           if not isinstance(f.dataType, SUPPORTED_TYPES)]
    if bad:
        raise TypeError(f"unsupported target column types: {', '.join(bad)}")


def conform(cells: dict[str, Column], schema: T.StructType, policy: str = "nullable") -> list[Column]:
    """Columns of ``schema`` built from text ``cells``, plus ``bad_columns``.

    ``cells`` maps a target column name to its text; an absent name is a
    missing cell. ``bad_columns`` lists, in target order, the columns whose
    text could not be converted; it is empty, never NULL, when all converted.
    """
    if policy not in ("nullable", "defaults"):
        raise ValueError(f"unknown policy {policy!r}")
    check_supported(schema)
    out, flags = [], []
    for field in schema.fields:
        text = cells.get(field.name, F.lit(None).cast("string"))
        value = convert(text, field.dataType)
        flags.append(F.when(is_bad(text, value) & ~(text.isin(*MISSING_TEXTS) if policy == "defaults"
                                                    else F.lit(False)), F.lit(field.name)))
        if policy == "defaults":
            value = F.when(text.isNull() | text.isin(*MISSING_TEXTS), _default(field.dataType)).otherwise(value)
        out.append(value.cast(field.dataType).alias(field.name))
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return out + [bad.alias("bad_columns")]


def record_map(df_columns: list[str]) -> Column:
    """A name-to-text map of the given columns; a NULL cell keeps its key."""
    pairs = []
    for name in df_columns:
        pairs += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*pairs)
