"""Training-corpus operators: deduplication, scanning, mixing, scoring, encoding, search."""
