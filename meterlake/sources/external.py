"""Extract trips from databases and web APIs.

Each extract is saved unmodified as a landing file. It then goes through the same validation as any
other file, and a refresh can be rerun without querying the source system again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    replace,
    split,
    when,
)

from meterlake.periods import Period
from meterlake.schema import LANDING_SCHEMA, to_ddl
from meterlake.sinks.folders import Folder
from meterlake.sources.landing import LandingFile, normalize


def build_time_predicates(column: str, month: date, count: int) -> list[str]:
    """Build SQL predicates that split a table into `count` partitions on the timestamp `column`.

    The month is divided into equal ranges. Earlier and null timestamps go to the first partition
    and later ones to the last, so every row is covered.
    """
    period = Period.of(month)
    start = datetime.combine(period.start, datetime.min.time())
    step = (period.end - period.start) / count
    # Use the JDBC timestamp escape syntax, which each driver translates to its own SQL dialect.
    bounds = [f"{{ts '{start + step * n:%Y-%m-%d %H:%M:%S}'}}" for n in range(1, count)]
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    month: date,
    pickup_column: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all rows of a JDBC table or parenthesised subquery containing one month of trips.

    The read uses `connections` parallel connections and is partitioned on `pickup_column`, which
    must follow the database's identifier syntax. `properties` holds credentials and other JDBC
    options.
    """
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
    options |= {name: str(value) for name, value in (properties or {}).items()}
    predicates = build_time_predicates(pickup_column, month, connections)
    return spark.read.jdbc(url, table, predicates=predicates, properties=options)


def build_page_urls(spark: SparkSession, template: str, pages: range) -> DataFrame:
    """Build one `url` row per page by substituting the page number for `{page}` in `template`."""
    page_numbers = spark.range(pages.start, pages.stop, pages.step)
    url = replace(lit(template), lit("{page}"), col("id").cast("string"))
    return page_numbers.select(url.alias("url"))


def make_fetcher(
    headers: Mapping[str, str] | None = None,
    attempts: int = 4,
    pause_seconds: float = 1.0,
    timeout_seconds: float = 60.0,
) -> Callable[[str], str]:
    """Return a function that fetches a URL, retrying transient errors with exponential backoff.

    The function is self-contained, so executors can run it without having this package installed.
    """
    request_headers = dict(headers or {})

    def fetch(url: str) -> str:
        for attempt in range(1, attempts + 1):
            try:
                with urlopen(
                    Request(url, headers=request_headers), timeout=timeout_seconds
                ) as response:
                    return response.read().decode("utf-8")
            except (OSError, HTTPException) as error:
                is_permanent = (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if is_permanent or attempt == attempts:
                    raise
                time.sleep(pause_seconds * 2 ** (attempt - 1))
        raise ValueError("At least one attempt is needed")

    return fetch


def fetch_pages(
    pages: DataFrame, connections: int = 8, fetch: Callable[[str], str] | None = None
) -> DataFrame:
    """Fetch the response `body` for each `url` in `pages` on the executors.

    `connections` limits only the fetch concurrency: the responses are then repartitioned across
    all shuffle partitions. A failed fetch fails the job, because skipping a page would lose trips.
    """
    fetch_url = fetch or make_fetcher()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                yield pa.record_batch({"url": [url], "body": [fetch_url(url)]})

    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("url").repartition(connections)
    return urls.mapInArrow(fetch_partition, "url string, body string").repartition(
        num_partitions, "url"
    )


def parse_pages(
    bodies: DataFrame,
    *,
    fields: Iterable[str] = LANDING_SCHEMA,
    json_lines: bool = False,
) -> DataFrame:
    """Parse each page's `body` into one row per record, with `fields` as string columns.

    A page must be a JSON array of objects, or one object per line if `json_lines` is set. A
    malformed page fails the job.
    """
    if json_lines:
        # Join the lines into a JSON array to parse once per page instead of once per line.
        lines = F.filter(
            split("body", "\n"), lambda line: btrim(line, lit(" \t\r")) != ""
        )
        json_array = concat(lit("["), array_join(lines, ","), lit("]"))
        bodies = bodies.withColumn("body", json_array)
    records_type = f"array<struct<{to_ddl(dict.fromkeys(fields, 'string'))}>>"
    records = when(
        col("body").rlike(r"\A\s*\["),
        from_json("body", records_type, {"mode": "FAILFAST"}),
    ).otherwise(raise_error("A page is not a JSON list"))
    return bodies.select(inline(records))


def read_api(
    pages: DataFrame,
    *,
    fields: Iterable[str] = LANDING_SCHEMA,
    json_lines: bool = False,
    connections: int = 8,
    fetch: Callable[[str], str] | None = None,
) -> DataFrame:
    """Read the records from each `url` in `pages` using `fetch_pages` and `parse_pages`."""
    return parse_pages(
        fetch_pages(pages, connections, fetch), fields=fields, json_lines=json_lines
    )


def write_landing_file(extract_df: DataFrame, file: LandingFile) -> LandingFile:
    """Write `extract_df` as a landing file, raising first if a required column is missing."""
    normalize(extract_df, file)
    Folder(file.path, table_format=file.file_format).replace(extract_df)
    return file
