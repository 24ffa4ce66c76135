"""Column-level helpers: rounding, name rules, lookups and statistics."""
