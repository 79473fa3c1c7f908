"""Decoders for the JSON payloads of the exposure and clickstream topics.

Every decoder adds a struct column holding the decoded fields plus an
``error`` text, NULL when the message decoded. Callers split on it with
``operators.relational.split_on_error``: rows without an error go on, the
others to a quarantine, so a bad message never stops a job and is never
silently lost.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import EXPOSURE_FIELDS

_CORRUPT = "_corrupt"
_OPTS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
         "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_one_value(text: Column) -> Column:
    """True for exactly one JSON value: the reader by itself ignores what follows the first."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def _text_fields(*names: str) -> T.StructType:
    """A struct of text fields plus the corrupt-record slot.

    Reading a member into a text field keeps strings as decoded text and gives
    numbers, booleans and nested values as their JSON text.
    """
    return T.StructType([T.StructField(n, T.StringType()) for n in names]
                        + [T.StructField(_CORRUPT, T.StringType())])


def with_exposure_fields(df: DataFrame, value: str = "value", out: str = "_d",
                         strict: bool = False) -> DataFrame:
    """Add struct ``out`` decoding an exposure message into its four text fields.

    Lenient decoding gives NULL for a missing member or JSON null, and sets
    ``error`` to 'unparseable' for a value that is NULL, empty, not JSON or not
    an object. Strict decoding also sets ``error`` to 'missing <field>' for the
    first absent field in the order userid, domain_name, layer_name,
    experiment_name.
    """
    parsed = df.withColumn("_json", F.from_json(F.col(value), _text_fields(*EXPOSURE_FIELDS), _OPTS))
    ok = F.col("_json").isNotNull() & F.col(f"_json.{_CORRUPT}").isNull() & _is_one_value(F.col(value))
    reason = F.when(~ok | F.col(value).isNull(), F.lit("unparseable"))
    if strict:
        for name in EXPOSURE_FIELDS:
            reason = reason.when(F.col(f"_json.{name}").isNull(), F.lit(f"missing {name}"))
    fields = [F.when(ok, F.col(f"_json.{n}")).alias(n) for n in EXPOSURE_FIELDS]
    return parsed.withColumn(out, F.struct(*fields, reason.alias("error"))).drop("_json")


def with_news_event(df: DataFrame, value: str = "value", out: str = "_d") -> DataFrame:
    """Add struct ``out`` decoding a clickstream message into ``userid``, ``event``, ``epoch_ms``.

    The message is an object with member ``content``, itself an object or a
    JSON string holding one. ``content.event`` is required and kept as exact
    text; ``content.properties`` is required, as an object or a string holding
    one; ``content.time`` is optional epoch milliseconds, 1 when missing or
    null; ``properties.userId`` is optional and read as text. ``error`` names
    the first missing or malformed part.

    Each nesting level is parsed once, in its own projection, and the later
    levels read the earlier results.
    """
    staged = (df.withColumn("_outer", F.from_json(F.col(value), _text_fields("content"), _OPTS))
              .withColumn("_content", F.from_json(F.col("_outer.content"),
                                                  _text_fields("time", "event", "properties"), _OPTS))
              .withColumn("_props", F.from_json(F.col("_content.properties"), _text_fields("userId"), _OPTS)))

    def is_object(c: str, text: str) -> Column:
        return F.col(c).isNotNull() & F.col(f"{c}.{_CORRUPT}").isNull() & _is_one_value(F.col(text))

    time_text = F.col("_content.time")
    time_ms = F.when(time_text.rlike(r"\A-?[0-9]+\z"), time_text.try_cast("bigint"))
    error = (F.when(F.col(value).isNull(), F.lit("null value"))
             .when(~is_object("_outer", value), F.lit("unparseable"))
             .when(F.col("_outer.content").isNull(), F.lit("no content"))
             .when(~is_object("_content", "_outer.content"), F.lit("content is not an object"))
             .when(F.col("_content.event").isNull(), F.lit("no event"))
             .when(F.col("_content.properties").isNull(), F.lit("no properties"))
             .when(~is_object("_props", "_content.properties"), F.lit("properties is not an object"))
             .when(time_text.isNotNull() & time_ms.isNull(), F.lit("time is not an integer")))
    decoded = F.struct(F.col("_props.userId").alias("userid"), F.col("_content.event").alias("event"),
                       F.coalesce(time_ms, F.lit(1).cast("bigint")).alias("epoch_ms"), error.alias("error"))
    return staged.withColumn(out, decoded).drop("_outer", "_content", "_props")


def _compact_json_udf():
    """Build the UDF from nested functions so it is shipped to executors by
    value and does not need this package installed there."""
    def compact(values: pd.Series) -> pd.Series:
        class Number(str):
            """A number's own text, so that no digit changes."""

        def refuse(name):
            raise ValueError(name)

        def render(node):
            if isinstance(node, dict):
                return "{" + ",".join(f"{render(k)}:{render(v)}" for k, v in node.items() if v is not None) + "}"
            if isinstance(node, list):
                return "[" + ",".join(map(render, node)) + "]"
            if isinstance(node, Number):
                return str(node)
            text = json.dumps(node, ensure_ascii=False)
            # Half of a surrogate pair has no UTF-8 form and stays an escape.
            return text if text.isascii() or not any("\ud800" <= c <= "\udfff" for c in text) else json.dumps(node)

        def one(text):
            if text is None:
                return None
            try:
                node = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=refuse)
                return render(node) if isinstance(node, dict) else None
            except (ValueError, RecursionError):
                return None

        return values.map(one)

    return F.pandas_udf(compact, T.StringType())


def compact_json_without_nulls(value: Column | str) -> Column:
    """Compact JSON text of an object with null members removed at every depth.

    NULL when the text is not a JSON object. Spark has no built-in that drops
    nulls from arbitrarily nested JSON, so this is a small Arrow-batched helper.
    """
    return _compact_json_udf()(value)
