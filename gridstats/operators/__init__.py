"""DataFrame operators: filters, statistics, ranking, quality checks and points."""
