"""YAML or JSON configuration for landing files, so adding a fleet requires no code changes.

sources:
  - name: green_tripdata_%Y-%m.parquet     # recorded as source_file; a strftime pattern
    stored_as: green/%Y-%m.parquet         # relative to the landing folder; default: name
    first_month: 2023-01
    last_month: 2023-05                    # default: first_month
    format: parquet                        # default; or csv, json, orc
    options: {}                            # Spark reader options
    columns:                               # standard column name: source column name
      tpep_pickup_datetime: lpep_pickup_datetime
expectations:                              # optional; a refresh rejects files that fail them
  - name: distance_known
    condition: trip_distance IS NOT NULL   # SQL predicate using the standard column names
    allowed_share: 0.1                     # max fraction of failing rows per file; default: 0
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Any

from pyspark.sql.functions import expr

from meterlake import filesystem
from meterlake.periods import Period
from meterlake.quality.expectations import Expectation
from meterlake.schema import LANDING_SCHEMA
from meterlake.sources.landing import LandingFile

_REQUIRED_KEYS = {"name", "first_month"}
_ALLOWED_KEYS = _REQUIRED_KEYS | {
    "stored_as",
    "last_month",
    "format",
    "options",
    "columns",
}


def load_source_config(path: str | Path) -> Mapping[str, Any]:
    """Load the source config from a local `.json` file, or from YAML if PyYAML is installed."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML declarations need PyYAML; install it or use JSON"
        ) from error
    return yaml.safe_load(text)


def _expand_source_files(
    source: Mapping[str, Any], landing_path: str
) -> Iterator[LandingFile]:
    if missing_keys := _REQUIRED_KEYS - source.keys():
        raise ValueError(f"A declared source lacks: {', '.join(sorted(missing_keys))}")
    columns = source.get("columns", {})
    if unknown_keys := (source.keys() - _ALLOWED_KEYS) | (
        columns.keys() - LANDING_SCHEMA.keys()
    ):
        raise ValueError(
            f"Source {source['name']} has unknown keys: {', '.join(sorted(unknown_keys))}"
        )
    path_pattern = source.get("stored_as", source["name"])
    for month in Period.of(source["first_month"], source.get("last_month")).months:
        yield LandingFile(
            name=month.strftime(source["name"]),
            path=filesystem.join(landing_path, month.strftime(path_pattern)),
            month=month,
            columns=columns,
            file_format=source.get("format", "parquet"),
            options=source.get("options", {}),
        )


def get_configured_files(
    config: Mapping[str, Any], landing_path: str
) -> list[LandingFile]:
    """Return one landing file for each configured source and month."""
    files = [
        file
        for source in config["sources"]
        for file in _expand_source_files(source, landing_path)
    ]
    if duplicates := [
        name for name, n in Counter(file.name for file in files).items() if n > 1
    ]:
        raise ValueError(f"Files are declared more than once: {', '.join(duplicates)}")
    return files


def get_configured_expectations(config: Mapping[str, Any]) -> list[Expectation]:
    """Return the data quality expectations that every configured file must meet."""
    return [
        Expectation(
            spec["name"], expr(spec["condition"]), float(spec.get("allowed_share", 0))
        )
        for spec in config.get("expectations", [])
    ]
