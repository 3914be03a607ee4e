"""Fingerprint documents with a homomorphic multiset hash, using only Spark SQL functions.

Each paragraph is hashed to a vector of 64 signed bytes (lanes). A fingerprint is the element-wise
sum of these vectors modulo 2^16, encoded as 256 hexadecimal digits. Addition is commutative, so the
fingerprint is independent of paragraph order. Paragraphs can be added or removed incrementally,
without rehashing the rest of the text.

Accidental collisions between different multisets of paragraphs are negligible, but the hash does
not protect against adversarial collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    conv,
    flatten,
    greatest,
    isnotnull,
    lit,
    sequence,
    sha2,
    shiftright,
    split,
    substring,
    transform,
    when,
    zip_with,
)

LANES = 64
EMPTY_FINGERPRINT = "0000" * LANES

_MODULUS = 1 << 16
_LANES_PER_WORD = 4


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def _array_sum(
    values: Column, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def _parse_hex_array(hex_string: Column, count: int, width: int) -> Column:
    """Parse `hex_string` into an array of `count` integers, reading `width` digits for each."""
    starts = sequence(lit(1), lit(count * width), lit(width))
    return _bind_once(
        hex_string,
        lambda text: transform(
            starts,
            lambda start: conv(substring(text, start, width), 16, 10).cast("long"),
        ),
    )


def _to_signed(value: Column, bits: int) -> Column:
    """Interpret the lowest `bits` of `value` as a two's complement integer."""
    sign_bit = 1 << (bits - 1)
    return value.bitwiseAND(2 * sign_bit - 1).bitwiseXOR(sign_bit) - sign_bit


def _decode_lanes(hex_string: Column) -> Column:
    lanes = transform(
        _parse_hex_array(hex_string, LANES, 4), lambda lane: _to_signed(lane, 16)
    )
    return when(isnotnull(hex_string), lanes)


def _encode_lanes(lanes: Column) -> Column:
    # Zero-pad to four hex digits: adding the modulus prepends a fifth digit, which is then dropped.
    padded = transform(
        lanes,
        lambda lane: substring(F.hex(lane.bitwiseAND(_MODULUS - 1) + _MODULUS), 2, 4),
    )
    return array_join(padded, "")


def fingerprint(text: Column, separator: str = r"\r?\n") -> Column:
    """Compute the fingerprint of the non-empty paragraphs in `text`, split on regex `separator`.

    Duplicate paragraphs are counted each time. Null or empty text returns `EMPTY_FINGERPRINT`.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    num_words = LANES // _LANES_PER_WORD
    hashes = transform(
        paragraphs,
        lambda paragraph: _parse_hex_array(sha2(paragraph, 512), num_words, 8),
    )

    def sum_vectors(vectors: Column) -> Column:
        def sum_word_lanes(word_idx: Column) -> Column:
            def sum_lane(shift: int) -> Column:
                return _array_sum(
                    vectors,
                    lambda vector: _to_signed(shiftright(vector[word_idx], shift), 8),
                )

            return array(*map(sum_lane, (24, 16, 8, 0)))

        return flatten(transform(sequence(lit(0), lit(num_words - 1)), sum_word_lanes))

    return _encode_lanes(_bind_once(hashes, sum_vectors))


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of both inputs' combined paragraphs, or null if either is null."""
    return _encode_lanes(
        zip_with(_decode_lanes(left), _decode_lanes(right), lambda a, b: a + b)
    )


def subtract_fingerprint(left: Column, right: Column) -> Column:
    """Return fingerprint `left` with the paragraphs of `right` removed, or null if either is null."""
    return _encode_lanes(
        zip_with(_decode_lanes(left), _decode_lanes(right), lambda a, b: a - b)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints, from 0 to 1.

    Only identical fingerprints score 1. Vectors of different paragraphs are nearly orthogonal, so
    the estimate is accurate to about 0.15 until lanes overflow, at roughly 20,000 paragraphs.
    """

    def compute_dice_coefficient(pair: Column) -> Column:
        dot_product = _array_sum(zip_with(pair[0], pair[1], lambda a, b: a * b))
        sum_of_squares = _array_sum(flatten(pair), lambda lane: lane * lane)
        return greatest(2 * dot_product / sum_of_squares, lit(0.0))

    estimate = _bind_once(
        array(_decode_lanes(left), _decode_lanes(right)), compute_dice_coefficient
    )
    return when(left == right, 1.0).when(left != right, estimate)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each document's full `text`.

    No shuffle is needed. Null text is treated as empty, duplicate rows are preserved, and empty
    input gives empty output.
    """
    return documents.withColumn("fingerprint", fingerprint(col("text")))
