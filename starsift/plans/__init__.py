"""Query plan helpers that keep joins, sorts and iterative passes distributed on skewed data."""
