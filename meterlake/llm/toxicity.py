"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a
document is compressed with both, and is flagged if the toxic dictionary saves enough bytes over the
ordinary one. That threshold, and the mapping from flagged windows to a score, are calibrated on all
labelled texts in a held-out fold.

Toxic text differs from ordinary text in only a few words, so dictionaries based on frequency alone
are nearly identical. Two techniques make them more discriminative. First, each contains words that
cover its own class and are rare in the other. Second, words are compressed as fixed-width hashes,
which prevents partial matches and makes the savings independent of word length.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expm1,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import apply_text_udf, splitmix64, struct_array
from meterlake.operators.joins import possible_matches
from meterlake.workspace import Materializer, interim_tables

WINDOW_WORDS = 32

_WORD_HASH_BYTES = 8
# Zstandard stores a window uncompressed unless it shrinks enough; this padding ensures it does.
_PADDING = bytes(32)
_CALIBRATION_FOLDS = 4
# A match saves about half a word hash. Ties between thresholds go to the one closest to that.
_THRESHOLDS = sorted(
    range(1, _WORD_HASH_BYTES), key=lambda saved: abs(2 * saved + 1 - _WORD_HASH_BYTES)
)
# Calibration buckets window counts on a log scale, so fewer than 150,000 rows are collected.
_STEPS_PER_LOG = 8
# Examples that share any of their MinHashes are treated as near-duplicates.
_NUM_MINHASHES = 3
# A dictionary word must meet a minimum lift (its rate in its own class relative to the other) and
# a minimum log-likelihood ratio (evidence). At moderate evidence it must also add one example's
# worth of coverage; weaker evidence requires more coverage, and stronger evidence less.
_MIN_LIFT = 20
_MIN_EVIDENCE = 4.0
_MODERATE_EVIDENCE = 8.0
# Prior weights, in `_build_features` order: a flagged window indicates toxicity. Calibration is
# regularized towards them, which matters when there are few examples.
_PRIOR_WEIGHTS = (-4.0, 3.0, 3.0, 0.0)
_PRIOR_STRENGTH = 0.3


def _hash_words(text: str) -> bytes:
    words = re.findall(r"\w+", text.casefold())
    return b"".join(map(xxhash.xxh3_64_digest, map(str.encode, words)))


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(
        dictionary + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=WINDOW_WORDS * _WORD_HASH_BYTES,
        dict_size=len(dict_data),
        min_match=6,
        hash_log=16,
    )
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, yield the bytes per window the toxic dictionary saves over the other."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        window_bytes = WINDOW_WORDS * _WORD_HASH_BYTES
        for hashed in map(_hash_words, texts.to_pylist()):
            windows = (
                hashed[i : i + window_bytes] + _PADDING
                for i in range(0, len(hashed), window_bytes)
            )
            yield np.array(
                [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows],
                np.int64,
            )


def _build_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    is_flagged = flagged_counts > 0
    return np.column_stack(
        [
            np.ones(len(flagged_counts)),
            is_flagged,
            np.log1p(flagged_counts),
            is_flagged * np.log1p(window_counts),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the byte savings that flag a window, and regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: Sequence[float]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the score and flagged window indices for each text in a batch."""
        savings = list(self.dictionaries.savings(texts))
        flagged = [np.flatnonzero(saved >= self.threshold) for saved in savings]
        features = _build_features(
            np.array(list(map(len, flagged))), np.array(list(map(len, savings)))
        )
        return struct_array(
            score=_logistic(features @ self.weights),
            flagged_windows=pa.array(flagged, pa.list_(pa.int64())),
        )


def _extract_words_and_minhashes(texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct word hashes and the MinHashes of its word trigrams."""
    words, minhashes = [], []
    seeds = np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
    for hashes in (
        np.frombuffer(_hash_words(text), "<u8") for text in texts.to_pylist()
    ):
        words.append(pa.array(hashes.view("<i8")).unique().to_numpy())
        padded = np.pad(hashes, (0, 3))
        trigrams = padded[:-2] + splitmix64(padded[1:-1] + splitmix64(padded[2:]))
        minhashes.append(
            splitmix64(trigrams[: max(1, len(hashes))] + seeds)
            .min(axis=1)
            .view(np.int64)
        )
    list_type = pa.list_(pa.int64())
    return struct_array(
        words=pa.array(words, list_type), marks=pa.array(minhashes, list_type)
    )


def _in_calibration_fold() -> Column:
    return xxhash64("text") % _CALIBRATION_FOLDS == 0


def _prepare_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct texts and return their label, fold, distinct `words` and MinHashes (`marks`)."""
    class_counts = dict(labels.groupBy("toxic").count().collect())

    def sample_class(toxic: bool) -> DataFrame:
        # Downsample first to keep the sort small; the limit enforces the upper bound.
        id_hash = xxhash64("doc_id")
        stride = max(1, class_counts.get(toxic, 0) // max_examples)
        sampled = labels.filter((col("toxic") == toxic) & (id_hash % stride == 0))
        return sampled.orderBy(id_hash).limit(max_examples)

    return (
        texts.join(broadcast(sample_class(True).union(sample_class(False))), "doc_id")
        .select("toxic", "text", xxhash64("text").alias("example"))
        .distinct()
        .withColumn("calibrates", _in_calibration_fold())
        .withColumn(
            "found",
            apply_text_udf(
                _extract_words_and_minhashes, "words array<long>, marks array<long>"
            ),
        )
        .select("toxic", "example", "calibrates", "found.*")
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word in their text appear discriminative."""
    minhash_window = Window.partitionBy("toxic", "mark")
    duplicates = (
        examples.select("toxic", "example", explode("marks").alias("mark"))
        .withColumn("first", F.min("example").over(minhash_window))
        .filter("example != first")
    )
    return examples.join(broadcast(duplicates), ["toxic", "example"], "left_anti")


def _select_covering_words(
    examples_by_word: Mapping[int, np.ndarray], evidence: Mapping[int, float]
) -> bytes:
    """Greedily select the words that cover the most examples and return them as dictionary bytes.

    An example's weight is halved each time it is covered, which excludes words that merely
    co-occur with stronger ones.
    """
    weights = {
        example: 1.0
        for examples in examples_by_word.values()
        for example in examples.tolist()
    }
    heap = sorted((-len(examples), word) for word, examples in examples_by_word.items())
    selected = []
    while heap:
        _, word = heapq.heappop(heap)
        examples = examples_by_word[word].tolist()
        coverage = math.fsum(map(weights.get, examples))
        if coverage < (_MODERATE_EVIDENCE / evidence[word]) ** 2:
            continue
        if heap and coverage < -heap[0][0]:
            heapq.heappush(heap, (-coverage, word))
        else:
            selected.append(word)
            weights.update((example, weights[example] / 2) for example in examples)
    # Put the best words last, since matches near the end of a dictionary are cheapest to encode.
    return np.array(selected[::-1], "<i8").tobytes()


def _train_dictionaries(
    examples: DataFrame, max_words: int, materialize: Materializer
) -> CompressionDictionaries:
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return CompressionDictionaries(b"", b"")
    occurrences = examples.select("toxic", "example", explode("words").alias("word"))

    doc_freq = {toxic: count_if(col("toxic") == toxic) for toxic in class_counts}
    rate = {toxic: doc_freq[toxic] / class_counts[toxic] for toxic in class_counts}
    overall_rate = count("*") / sum(class_counts.values())
    evidence = sum(
        doc_freq[t] * coalesce(log(rate[t] / overall_rate), lit(0))
        for t in (True, False)
    )
    dominant_class = when(rate[True] >= _MIN_LIFT * rate[False], True).when(
        rate[False] >= _MIN_LIFT * rate[True], False
    )
    candidate_words = materialize(
        occurrences.groupBy("word")
        .agg(dominant_class.alias("toxic"), evidence.alias("evidence"))
        .filter(isnotnull("toxic") & (col("evidence") >= _MIN_EVIDENCE))
        .orderBy(desc("evidence"), "word")
        .limit(max_words)
    )
    postings = (
        occurrences.join(broadcast(candidate_words), ["toxic", "word"])
        .groupBy("toxic", "word", "evidence")
        .agg(collect_list("example").alias("examples"))
        .toArrow()
    )
    rows = list(
        zip(*(postings[name].to_numpy() for name in ("toxic", "word", "examples")))
    )
    evidence_by_word = dict(
        zip(postings["word"].to_pylist(), postings["evidence"].to_pylist())
    )
    return CompressionDictionaries(
        toxic=_select_covering_words(
            {word: ids for toxic, word, ids in rows if toxic}, evidence_by_word
        ),
        ordinary=_select_covering_words(
            {word: ids for toxic, word, ids in rows if not toxic}, evidence_by_word
        ),
    )


def _fit_weights(
    features: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a count-weighted logistic regression by damped Newton steps. Return (loss, weights)."""
    weights = prior = np.array(_PRIOR_WEIGHTS)
    for _ in range(60):
        probs = _logistic(features @ weights)
        gradient = features.T @ (counts * (probs - is_toxic)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, np.abs(features @ step).max(initial=0))
    log_loss = counts @ np.logaddexp(
        0, np.where(is_toxic, -1, 1) * (features @ weights)
    )
    return log_loss + _PRIOR_STRENGTH / 2 * np.square(weights - prior).sum(), weights


def _count_calibration_outcomes(
    holdout: DataFrame,
    labels: DataFrame,
    train_examples: DataFrame,
    dictionaries: CompressionDictionaries,
) -> DataFrame:
    """Count labelled texts by `threshold`, `toxic`, `flagged` and total `windows`.

    Each near-duplicate cluster counts once, and is excluded if the dictionaries were trained on it.
    Texts are compressed map-side; only their counts are shuffled.
    """

    def compute_window_stats(texts: pa.Array) -> pa.Array:
        flag_masks = [
            saved[:, None] >= _THRESHOLDS for saved in dictionaries.savings(texts)
        ]
        return struct_array(
            marks=_extract_words_and_minhashes(texts).field("marks"),
            windows=pa.array(map(len, flag_masks), pa.int64()),
            flagged=pa.array(
                [mask.sum(axis=0) for mask in flag_masks], pa.list_(pa.int64())
            ),
        )

    def round_to_log_bucket(name: str) -> Column:
        return expm1(F.round(_STEPS_PER_LOG * log1p(name)) / _STEPS_PER_LOG).alias(name)

    window_stats = apply_text_udf(
        compute_window_stats, "marks array<long>, windows long, flagged array<long>"
    )
    train_clusters = train_examples.selectExpr("toxic", "marks[0] AS family")
    by_threshold = map_from_arrays(lit(_THRESHOLDS), "first.flagged")
    return (
        possible_matches(holdout, labels, ["doc_id"])
        .select("doc_id", window_stats.alias("found"))
        .selectExpr(
            "doc_id", "found.marks[0] AS family", "found.windows", "found.flagged"
        )
        .join(labels, "doc_id")
        .join(broadcast(train_clusters), ["toxic", "family"], "left_anti")
        .groupBy("toxic", "family")
        .agg(F.min(struct("doc_id", "windows", "flagged")).alias("first"))
        .select(
            "toxic",
            "first.windows",
            explode(by_threshold).alias("threshold", "flagged"),
        )
        .groupBy(
            "threshold",
            "toxic",
            round_to_log_bucket("flagged"),
            round_to_log_bucket("windows"),
        )
        .count()
    )


def _calibrate(outcomes: DataFrame) -> tuple[int, list[float]]:
    """Return the threshold and weights that minimize the loss on `outcomes`."""
    table = np.array(sorted(outcomes.collect()), float).reshape(
        -1, len(outcomes.columns)
    )
    fits = {}
    for threshold in _THRESHOLDS:
        _, is_toxic, flagged_counts, window_counts, counts = table[
            table[:, 0] == threshold
        ].T
        fits[threshold] = _fit_weights(
            _build_features(flagged_counts, window_counts), is_toxic, counts
        )
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1].tolist()


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_words: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the `documents` that have a non-null `toxic` value in `labels`.

    The dictionaries are trained on at most `max_examples` examples per class, sampled by id hash,
    and draw from the `max_words` most discriminative words. Calibration is not capped: it uses a
    quarter of all labelled texts, so scores reflect the true toxicity rate at any scale. It uses
    dictionaries trained without that fold; the final dictionaries use all examples. Exact and
    near-duplicates count once per label. If either class is missing, no window is ever flagged.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "boolean(toxic) AS toxic"
    ).dropna()
    with interim_tables(documents.sparkSession) as materialize:
        valid_labels = materialize(valid_labels.distinct())
        examples = _drop_near_duplicate_examples(
            materialize(_prepare_examples(texts, valid_labels, max_examples))
        )
        train_examples = examples.filter("NOT calibrates")
        provisional = _train_dictionaries(train_examples, max_words, materialize)
        calibration = _calibrate(
            _count_calibration_outcomes(
                texts.filter(_in_calibration_fold()),
                valid_labels,
                train_examples,
                provisional,
            )
        )
        return ToxicityModel(
            _train_dictionaries(examples, max_words, materialize), *calibration
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add three toxicity columns to `documents`, replacing any with the same names.

    score              probability that the text is toxic, from 0 to 1
    predicted          1 if the score is at least 0.5, else 0
    flagged_windows    0-based indices of the `WINDOW_WORDS`-word windows flagged as toxic

    Only `text` is read, without truncation, and nothing is shuffled. Null or empty text has no
    windows and scores the same as any text with no flagged windows. Duplicate rows are each scored.
    Empty input produces empty output.
    """
    prediction = apply_text_udf(
        model.judge, "score double, flagged_windows array<long>"
    )
    return documents.withColumn("score", prediction).withColumns(
        {
            "score": col("score")["score"],
            "predicted": (col("score")["score"] >= 0.5).cast("int"),
            "flagged_windows": col("score")["flagged_windows"],
        }
    )
