import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterlake.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    merge_fingerprints,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    subtract_fingerprint,
)
from meterlake.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples


def reference_fingerprint(text):
    lanes = np.zeros(64, np.int64)
    for paragraph in filter(None, re.split(r"\r?\n", text or "")):
        lanes += np.frombuffer(hashlib.sha512(paragraph.encode()).digest(), np.int8)
    return "".join(f"{lane % 65536:04X}" for lane in lanes)


def generate_paragraphs(seeds):
    return "\n".join(generate_text(seed, 12) for seed in seeds)


def pairs(spark, *text_pairs):
    df = create_small_df(spark, text_pairs, {"one": "string", "other": "string"})
    return df.select(*(fingerprint(col(name)).alias(name) for name in df.columns))


def test_fingerprints_match_reference_without_python_udf_or_shuffle(spark):
    rows = [
        (1, "a\r\nb\n\n\na"),
        (2, "lanes wrap around\n" * 3000),
        *EDGE_CASE_DOCUMENTS,
    ]

    result = fingerprint_documents(
        documents(spark, rows).withColumn("fingerprint", lit(0))
    )

    expected = [(row[0], reference_fingerprint(row[1])) for row in rows]
    assert_same_rows(collect_tuples(result, "doc_id", "fingerprint"), expected)
    assert reference_fingerprint(None) == EMPTY_FINGERPRINT
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_ignores_paragraph_order_but_detects_repeats_and_character_changes(spark):
    text_pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        ("a\nb", "a\nb\nb"),
        ("a\nb", "a\nB"),
        ("a\nb", "ab"),
    ]

    result = pairs(spark, *text_pairs).selectExpr("one = other").collect()

    assert [row[0] for row in result] == [True, False, False, False]


def test_merge_and_subtract_update_fingerprints_incrementally(spark):
    base, delta = col("one"), col("other")
    df = pairs(spark, (generate_paragraphs(range(9)), generate_paragraphs([2, 5])))

    merged, subtracted, merged_with_null = df.select(
        merge_fingerprints(base, delta),
        subtract_fingerprint(base, delta),
        merge_fingerprints(base, lit(None).cast("string")),
    ).first()

    assert merged == reference_fingerprint(generate_paragraphs([*range(9), 2, 5]))
    assert subtracted == reference_fingerprint(
        generate_paragraphs([0, 1, 3, 4, 6, 7, 8])
    )
    assert merged_with_null is None


def test_similarity_approximates_paragraph_overlap(spark):
    shifted_pairs = [
        (generate_paragraphs(range(40)), generate_paragraphs(range(n, n + 40)))
        for n in (0, 4, 20, 40)
    ]

    df = pairs(spark, *shifted_pairs, ("", None), ("", "a"))
    similarities = [
        row[0]
        for row in df.select(fingerprint_similarity(col("one"), col("other"))).collect()
    ]

    assert similarities == pytest.approx([1, 0.9, 0.5, 0, 1, 0], abs=0.2)
    assert [value == 1 for value in similarities] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]
