"""Brute-force DuckDB reference queries, used by tests to verify results expressible in SQL."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


COSINE_CLUSTERS_SQL = _read_sql("cosine_classes")
JACCARD_CLUSTERS_SQL = _read_sql("jaccard_classes")
LONGEST_MATCHING_RULES_SQL = _read_sql("longest_fitting_rules")
