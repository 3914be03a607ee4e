"""URL allowlists and blocklists, implemented with built-in Spark SQL functions only.

A rule is a canonical URL without a scheme, such as `example.net/en/`. It matches its host and all
subdomains by path prefix. Each page's URL is expanded into the few lookup keys that could match a
rule. A blocked Bloom filter of the rules discards most of those map-side, and only candidate
matches are shuffled to the exact hash join that removes false positives. The rule list can
therefore be any size, while the broadcast size stays bounded.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_or,
    broadcast,
    call_function,
    char,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from meterlake.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and an entry sets one bit in each of them.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_BLOOM_WORD_COLUMNS)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Percent escapes, and the unreserved characters that never need escaping (RFC 3986).
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def extract_host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path` up to `?` or `#`.

    Both are empty if the URL is null or has no `://`. Any port or userinfo stays in the host.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent escapes of unreserved characters and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = substr(part, lit(1), lit(3))
        rest = substr(part, lit(4))
        character = char(conv(substr(escape, lit(2)), 16, 10).cast("int"))
        normalized = when(character.rlike(_UNRESERVED_PATTERN), character).otherwise(
            upper(escape)
        )
        return when(
            part.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), concat(normalized, rest)
        ).otherwise(part)

    return array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape), ""
    )


def _normalize_host_and_path(df: DataFrame) -> DataFrame:
    """Canonicalize the `host` and `path` columns of URLs or rules."""
    without_userinfo = substring_index("host", "@", -1)
    host = rtrim(
        _normalize_percent_encoding(regexp_replace(without_userinfo, r":\d*$", "")),
        lit("."),
    )
    path = regexp_replace(_normalize_percent_encoding(col("path")), "//+", "/")
    return df.withColumns({"host": _ascii_lower(host), "path": path})


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments in a path. An empty path becomes `/`."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = left(acc, length(acc) - length(substring_index(acc, "/", -1)) - 1)
        child = concat(acc, lit("/"), segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    trailing_slash = when(
        substring_index(path, "/", -1).isin("", ".", ".."), "/"
    ).otherwise("")
    return concat(aggregate(split(path, "/"), lit(""), apply_segment), trailing_slash)


def _count_host_labels(host: str) -> Column:
    return size(split(host, r"\."))


def _block(blocks: int) -> Column:
    return pmod(xxhash64("rule"), lit(blocks))


def _bloom_bit_mask(word_index: int) -> Column:
    """Return the entry's bit mask for one word of its Bloom filter block."""
    shift = (
        shiftright(xxhash64("rule", lit(1)), 6 * word_index).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("long"), shift)


def apply_bloom_filter(
    lookups: DataFrame, entries: DataFrame, blocks: int
) -> DataFrame:
    """Keep the `lookups` whose `rule` passes a Bloom filter of `entries` with `blocks` blocks."""
    bloom = entries.groupBy(_block(blocks).alias("block")).agg(
        *(
            bit_or(_bloom_bit_mask(i)).alias(word)
            for i, word in enumerate(_BLOOM_WORD_COLUMNS)
        )
    )
    bit_checks = (
        col(word).bitwiseAND(_bloom_bit_mask(i)) != 0
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    )
    might_contain = reduce(and_, bit_checks, _block(blocks) == col("block"))
    return lookups.join(broadcast(bloom), might_contain, "left_semi")


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per canonical `rule`, with its `verdict`, host label count and path length."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(host, path).alias("rule"),
            _count_host_labels("host").alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _build_lookup_keys(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand each URL into a lookup key for every host label count and path length in the rules."""
    label_counts, path_lengths = entries.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()

    def explode_up_to(values: list[int], limit: Column) -> Column:
        return explode(
            F.filter(lit(sorted(values)).cast("array<int>"), lambda n: n <= limit)
        )

    return (
        urls.withColumn(
            "labels", explode_up_to(label_counts, _count_host_labels("host"))
        )
        .withColumn("path_length", explode_up_to(path_lengths, length("path")))
        .selectExpr(
            *urls.columns,
            "substring_index(host, '.', -labels) || left(path, path_length) AS rule",
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    normalize: bool = False,
    bits_per_rule: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule` (or null) and `verdict` for each page.

    `rules` has `host`, `path` and `verdict` (allow or block) columns. The longest matching rule
    wins, with ties going to the longer host; a rule listed with both verdicts blocks. Unmatched
    pages get `default`. The Bloom filter size affects only shuffle volume, never the result.

    URLs are matched as written, which suits canonical crawler URLs. Otherwise, pass `normalize` so
    that userinfo, ports, trailing dots, unnecessary escapes, repeated slashes, dot segments and
    empty paths cannot bypass a rule. `host` and `path` are then returned in canonical form.

    A null rule path is treated as empty and matches every path. Rules that can never match or have
    an unknown verdict are ignored. A null URL matches no rule, and URLs are never truncated.
    Duplicate rows and rows with a null id are preserved. Other columns are ignored. Empty input
    produces empty output.
    """
    urls = pages.select("page_id", *extract_host_and_path(col("url")))
    if normalize:
        # A rule's path is only a prefix, so its dots are not treated as complete dot segments.
        rules = _normalize_host_and_path(rules)
        urls = _normalize_host_and_path(urls).withColumn(
            "path", _remove_dot_segments(col("path"))
        )
    entries = materialize(_canonicalize_rules(rules))
    target_blocks = math.ceil(entries.count() * bits_per_rule / (8 * _BLOCK_BYTES))
    blocks = max(1, min(target_blocks, max_filter_bytes // _BLOCK_BYTES))

    page = struct(*urls.columns).alias("page")
    # Adaptive query execution splits the skewed partition of a rule that matches many pages.
    best_matches = (
        apply_bloom_filter(_build_lookup_keys(urls, entries), entries, blocks)
        .join(entries.hint("shuffle_hash"), "rule")
        .groupBy(page)
        .agg(F.max(struct(length("rule"), "labels", "rule", "verdict")).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return (
        urls.select(page)
        .join(best_matches, "page", "left")
        .select("page.*", "winner.rule", verdict)
    )
