"""DataFrame operators: joins, aggregates, windows, row changes, versioned
tables and catalog helpers."""
