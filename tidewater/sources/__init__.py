"""Typed readers for tables, text files, headerless CSV and message topics."""

from tidewater.sources.files import read_lines, read_typed_csv, stream_lines
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.sources.topics import read_topic, topic_reader_options

__all__ = ["read_lines", "read_typed_csv", "stream_lines", "read_table", "stream_table",
           "table_path", "read_topic", "topic_reader_options"]
