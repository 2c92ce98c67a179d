"""DuckDB queries for the reports expressible in SQL. Each assumes unique ids and is intended for small tables."""

from __future__ import annotations

from importlib.resources import files

SUBSTRING_DEDUP_SQL = (files(__package__) / "substring_dedup.sql").read_text()
BENCHMARK_CONTAMINATION_SQL = (
    files(__package__) / "benchmark_contamination.sql"
).read_text()
NEAREST_VECTORS_SQL = (files(__package__) / "nearest_vectors.sql").read_text()
