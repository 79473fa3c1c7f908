"""Record schemas. Every reader uses one of these; nothing is inferred."""

from pyspark.sql import types as T


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "TIMESTAMP": T.TimestampType()}


def _struct(ddl: str) -> T.StructType:
    """A nullable struct from 'name TYPE, ...' with the simple types above."""
    fields = [part.split() for part in ddl.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


# Behaviour log in its fixed field order; epoch_s is event time in seconds.
USER_BEHAVIOR = _struct(
    "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT")

# The live behaviour feed: the same records with their arrival, which ingest_ts and then arrival_id put in order.
BEHAVIOR_FEED = _struct(
    "arrival_id BIGINT, ingest_ts TIMESTAMP, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT")

ABANDONED_CARTS = _struct("arrival_id BIGINT, user_id BIGINT, item_id BIGINT, carted_at TIMESTAMP")

# A message topic as landed files: one row per message, value as text.
EXPOSURE_MESSAGES = _struct(
    "partition INT, offset BIGINT, ingest_ts TIMESTAMP, value STRING")
NEWS_MESSAGES = _struct("offset BIGINT, ingest_ts TIMESTAMP, value STRING")
ARCHIVED_EVENTS = _struct(
    "bucket STRING, offset BIGINT, ingest_ts TIMESTAMP, userid STRING, event STRING, epoch_ms BIGINT")

# The four text fields of an A/B exposure message.
EXPOSURE_FIELDS = ("userid", "domain_name", "layer_name", "experiment_name")

# Lines of text files and socket-style timed lines.
TEXT_LINES = _struct(
    "line_id BIGINT, ingest_ts TIMESTAMP, doc STRING, line_no INT, value STRING")
TIMED_LINES = _struct("line_id BIGINT, ingest_ts TIMESTAMP, value STRING")

WORD_TALLIES = _struct("word STRING, count INT")
STUDENTS = _struct("s_no STRING, s_name STRING")
ENROLMENTS = _struct("c_no STRING, s_no STRING")

# Keyed user table and the raw change records applied to it.
USER_INFO = _struct("userid STRING, name STRING, age INT")
USER_CHANGES = _struct(
    "seq BIGINT, userid STRING, name STRING, age STRING, op_ts TIMESTAMP")
