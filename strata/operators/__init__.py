"""Reusable relational building blocks, each a composition of built-in
DataFrame operators (aggregates with map-side combine, windows over bounded
groups, size-checked broadcast joins)."""
