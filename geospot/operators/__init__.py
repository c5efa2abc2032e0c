"""DataFrame operators: filters, grid-keyed spatial joins, zone counts, hot cells."""
