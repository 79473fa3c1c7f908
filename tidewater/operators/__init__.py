"""DataFrame operators: relational, windowed, ranking, sequence and keyed-table."""
