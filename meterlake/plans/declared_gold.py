"""Gold tables declared in YAML or JSON, so that adding a report requires no code changes.

    tables:                                    # in any order
      - name: daily_tips
        source: valid_trips                    # or another declared table
        filter: tip_amount >= 0                # optional; SQL predicate on the source columns
        group_by:                              # optional; column name: SQL expression
          day: date(tpep_pickup_datetime)
        measures:                              # optional; column name: SQL aggregate
          tips: sum(tip_amount)
        columns: [day, tips]                   # optional; the columns to select
        partition_by: [day]                    # optional

`valid_trips` has all landing columns, plus `source_file`, `pickup_month` and `pickup_hour`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import partial
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterlake.errors import DeclarationError
from meterlake.session import run_concurrently
from meterlake.sinks.datasets import DatasetFactory

VALID_TRIPS = "valid_trips"


def _aliased_expressions(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in expressions.items()]


@dataclass(frozen=True)
class DeclaredTable:
    """A single table definition in a declaration."""

    name: str
    source: str
    filter: str = "true"
    group_by: Mapping[str, str] = field(default_factory=dict)
    measures: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ("*",)
    partition_by: Sequence[str] = ()

    def rows_from(self, source_df: DataFrame) -> DataFrame:
        """Build the table's DataFrame. Spark resolves all columns here, before any job runs."""
        try:
            # Without the alias, Spark would also resolve columns that the source has dropped.
            df = source_df.alias(self.source).filter(self.filter)
            if self.measures:
                df = df.groupBy(*_aliased_expressions(self.group_by)).agg(
                    *_aliased_expressions(self.measures)
                )
            elif self.group_by:
                df = df.select(*_aliased_expressions(self.group_by)).distinct()
            df = df.select(*self.columns)
        except AnalysisException as error:
            error_message = str(error).strip().splitlines()[0]
            raise DeclarationError(f"Table {self.name}: {error_message}") from error
        if missing_columns := set(self.partition_by) - set(df.columns):
            raise DeclarationError(
                f"Table {self.name} has no column {', '.join(sorted(missing_columns))}"
            )
        return df


def _parse_declaration(declaration: Mapping[str, Any]) -> dict[str, DeclaredTable]:
    tables: dict[str, DeclaredTable] = {}
    for entry in declaration.get("tables", []):
        name = entry.get("name", "")
        if not re.fullmatch(r"[A-Za-z]\w*", name) or name in {VALID_TRIPS, *tables}:
            raise DeclarationError(
                f"A table needs a plain name of its own, not '{name}'"
            )
        if unknown_keys := entry.keys() - {
            table_field.name for table_field in fields(DeclaredTable)
        }:
            raise DeclarationError(
                f"Table {name} has unknown keys: {', '.join(sorted(unknown_keys))}"
            )
        if "source" not in entry:
            raise DeclarationError(f"Table {name} has no source")
        tables[name] = DeclaredTable(**entry)
    if not tables:
        raise DeclarationError("No tables are declared")
    return tables


def _topological_batches(
    tables: Mapping[str, DeclaredTable],
) -> Iterator[list[DeclaredTable]]:
    """Yield batches of tables in topological order; each batch depends only on earlier ones."""
    for table in tables.values():
        if table.source != VALID_TRIPS and table.source not in tables:
            raise DeclarationError(
                f"Table {table.name} has the unknown source {table.source}"
            )
    sorter = TopologicalSorter(
        {t.name: {t.source} - {VALID_TRIPS} for t in tables.values()}
    )
    try:
        sorter.prepare()
    except CycleError as error:
        raise DeclarationError(
            f"Tables read each other: {' -> '.join(error.args[1])}"
        ) from error
    while ready := sorter.get_ready():
        yield [tables[name] for name in ready]
        sorter.done(*ready)


def build_declared_tables(
    trips: DataFrame, declaration: Mapping[str, Any], dataset_factory: DatasetFactory
) -> dict[str, DataFrame]:
    """Rebuild each declared table from its published source and return the written tables by name.

    Unknown sources, unknown columns and dependency cycles raise `DeclarationError` before any write.
    """
    batches = list(_topological_batches(_parse_declaration(declaration)))
    planned_dfs = {VALID_TRIPS: trips}
    for table in (table for batch in batches for table in batch):
        planned_dfs[table.name] = table.rows_from(planned_dfs[table.source])

    published_dfs: dict[str, DataFrame] = {}

    def publish(table: DeclaredTable) -> tuple[str, DataFrame]:
        df = table.rows_from(published_dfs.get(table.source, trips))
        dataset = dataset_factory(table.name, tuple(table.partition_by))
        dataset.replace(df)
        return table.name, dataset.read(trips.sparkSession, dict(df.dtypes))

    for batch in batches:
        published_dfs.update(
            run_concurrently(trips.sparkSession, [partial(publish, t) for t in batch])
        )
    return published_dfs
