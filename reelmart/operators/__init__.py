"""Domain-agnostic DataFrame operators: joins, ranking, window functions and graph algorithms."""
