"""DataFrame operators: fill, merge, lookup joins, statistics, words and models."""
