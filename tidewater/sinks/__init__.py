"""Writers for files, JDBC tables and topics, and per-batch idempotent writers."""
