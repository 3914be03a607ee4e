"""Small synthetic corpora and shared test helpers."""

import random

import duckdb
import pyarrow.parquet as pq

from meterlake.session import create_small_df
from tests.support import assert_same_rows, collect_tuples

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that collide with the operators' output or intermediate columns, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "score",
    "row",
    "rank",
    "count",
    "shard",
    "digest",
    "rule",
    "a.b",
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "su", "ten", "ra", "vo", "ni", "pe", "dul"),
):
    """Generate `num_words` random words of one to four `syllables` each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 120_000)

# Nulls in every column, texts without words, a very long text, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "web"),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\x0b\x0c", None, "web"),
    (9004, "12 34 !?", "en", None),
    (9005, LONG_TEXT, None, "books"),
    (9006, "İstanbul \u00a0 ẞ e\u0301 \U0001f600 \U00020000\x00", None, None),
    (9007, generate_text("repeated", 40), None, "web"),
    (9007, generate_text("repeated", 40), None, "web"),
    (None, generate_text("no id", 30), None, "web"),
    (None, None, None, None),
]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Create a multi-partition DataFrame from (id, text) rows with optional language and source."""
    padded = [(*row, None, None)[: len(DOCUMENT_SCHEMA)] for row in rows]
    return with_conflicting_columns(
        create_small_df(spark, padded, DOCUMENT_SCHEMA).coalesce(3)
    )


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(df, sql, data_dir, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_tuples(df), expected.fetchall())


def brute_force_components(ids, are_linked):
    """Return (ID, degree, minimum ID in its component, whether it is that minimum) for each row."""
    nodes = [index for index, row_id in enumerate(ids) if row_id is not None]
    neighbors = {a: {b for b in nodes if a != b and are_linked(a, b)} for a in nodes}
    component_rows = [(None, 0, None, True)] * (len(ids) - len(nodes))
    for node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbors.get, frontier)) - visited
        component_id = min(ids[member] for member in visited)
        component_rows.append(
            (ids[node], len(neighbors[node]), component_id, component_id == ids[node])
        )
    return component_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
