"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character 4-grams of all training texts, and each language's counts are used to fit
a smoothed model backed by sorted hash arrays. A text is assigned the language whose model has the
lowest cross-entropy (bits per character), and is rejected if that exceeds the language's threshold.

Models too large to send to every task are fitted as a table instead and applied with joins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    reverse,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterlake.llm.batches import (
    apply_text_udf,
    lengths_to_offsets,
    splitmix64,
    iter_text_slices,
    struct_array,
    sanitized_text,
)
from meterlake.schema import to_ddl
from meterlake.workspace import interim_tables, materialize

UNDETERMINED = "und"

# Four 16-bit symbols are packed into one 64-bit key, with the last symbol in the lowest bits.
_NGRAM_ORDER = 4
_SYMBOL_BITS = 16
_SPACE = ord(" ")
_CALIBRATION_FOLDS = 8
# Used for languages without calibration texts: half the cross-entropy of a uniform model.
_DEFAULT_REJECTION_THRESHOLD = _SYMBOL_BITS / 2
_PREDICTION_SCHEMA = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_char": "double",
    "rejected": "boolean",
}
_NGRAM_COUNTS_SCHEMA = "lang string, calibrates boolean, gram long, count long"


def _encode_character(character: str) -> int:
    """Encode a character in 16 bits, lowercasing letters and marks and mapping others to a space.

    Code points in the supplementary planes share a range of otherwise unused codes.
    """
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code = ord(character.lower()[0])
    return code if code <= 0xFFFF else 0xD800 + code % 0x2000


def extract_character_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram keys of all texts (one per symbol) and the count per text.

    Consecutive characters that are neither letters nor marks collapse to a single space.
    """
    padded = [" " * (_NGRAM_ORDER - 1) + text + " " for text in texts]
    offsets = lengths_to_offsets(list(map(len, padded)))[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = pc.unique(pa.array(code_points)).to_numpy()
    lookup = np.zeros(alphabet.max() + 1, np.uint16)
    lookup[alphabet] = [_encode_character(chr(code_point)) for code_point in alphabet]
    symbols = lookup[code_points]

    is_letter = symbols != _SPACE
    is_predicted = is_letter | np.roll(is_letter, 1)
    keep_mask = is_predicted.copy()
    keep_mask[offsets[:, None] + np.arange(_NGRAM_ORDER - 1)] = True
    normalized = symbols[keep_mask]
    keys = np.zeros(len(normalized) - _NGRAM_ORDER + 1, np.uint64)
    for shift in range(_NGRAM_ORDER):
        keys <<= np.uint64(_SYMBOL_BITS)
        keys |= normalized[shift : shift + len(keys)]
    counts = np.add.reduceat(is_predicted, offsets, dtype=np.int64)
    return keys[is_predicted[keep_mask][_NGRAM_ORDER - 1 :]], counts


def _ngram_suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << _SYMBOL_BITS * length) - 1)


def _ngram_context(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(_SYMBOL_BITS)


class _SortedHashLookup:
    """Numeric lookup table that uses binary search over sorted key hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = splitmix64(keys)
        order = hashes.argsort()
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        hashes = splitmix64(keys)
        indices = self._hashes.searchsorted(hashes).clip(max=len(self._hashes) - 1)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class KneserNey:
    """Interpolated Kneser-Ney model fitted on the `counts` of one or more distinct n-grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._levels = []
        for order in range(_NGRAM_ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_idx = np.unique(_ngram_context(keys), return_inverse=True)
            totals = np.bincount(context_idx, counts)
            discounted_probs = _SortedHashLookup(
                keys, (counts - discount) / totals[context_idx]
            )
            backoffs = _SortedHashLookup(
                contexts, discount * np.bincount(context_idx) / totals
            )
            self._levels.insert(0, (discounted_probs, backoffs))
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            keys, counts = np.unique(_ngram_suffix(keys, order - 1), return_counts=True)

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context."""
        prob = np.full(len(keys), 2.0**-_SYMBOL_BITS)
        for order, (discounted_probs, backoffs) in enumerate(self._levels, start=1):
            ngrams = _ngram_suffix(keys, order)
            prob = (
                discounted_probs.get(ngrams, 0)
                + backoffs.get(_ngram_context(ngrams), 1) * prob
            )
        return -np.log2(prob)


def _cross_entropies(models: Mapping[str, KneserNey], texts: list[str]) -> tuple:
    """Return a text-by-model matrix of bits per symbol, and the symbol count of each text."""
    keys, counts = extract_character_ngrams(texts)
    ngrams = pa.array(keys).dictionary_encode()
    unique_keys = ngrams.dictionary.to_numpy()
    indices = ngrams.indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(counts)[:-1][counts > 0]
    totals = np.zeros((len(texts), len(models)))
    for model_idx, model in enumerate(models.values()):
        totals[counts > 0, model_idx] = np.add.reduceat(
            model.bits(unique_keys)[indices], offsets
        )
    return totals / counts.clip(min=1)[:, None], counts


def _have_letters(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts])


def _build_predictions(
    languages: Sequence[str],
    thresholds: Mapping[str, float],
    entropies: np.ndarray,
    counts: np.ndarray,
    has_letter: np.ndarray,
) -> pa.StructArray:
    labels = np.array([*languages, UNDETERMINED])
    is_scorable = has_letter & bool(languages)
    min_entropy = entropies.min(axis=1, initial=np.inf)
    best_idx = np.where(
        is_scorable, entropies.argmin(axis=1) if languages else 0, len(languages)
    )
    # Characters are correlated, so scale the evidence by only the square root of the length.
    odds = np.exp2((min_entropy[:, None] - entropies) * np.sqrt(counts)[:, None]).sum(
        axis=1
    )
    cutoffs = np.array(
        [thresholds.get(label, _DEFAULT_REJECTION_THRESHOLD) for label in labels]
    )
    return struct_array(
        lang_pred=pa.array(labels[best_idx], pa.string()),
        score=pa.array(is_scorable / odds.clip(min=1)),
        bits_per_char=pa.array(min_entropy, mask=~is_scorable),
        rejected=pa.array(~is_scorable | (min_entropy > cutoffs[best_idx])),
    )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and rejection thresholds (`limits`) in bits per character."""

    models: Mapping[str, KneserNey]
    limits: Mapping[str, float]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a batch; see `identify_languages`."""
        strings = texts.to_pylist()
        entropies, counts = _cross_entropies(self.models, strings)
        return _build_predictions(
            list(self.models), self.limits, entropies, counts, _have_letters(strings)
        )


@dataclass(frozen=True)
class StoredLanguageModels:
    """Language models materialized as one `weights` table for the lifetime of the application."""

    weights: DataFrame
    languages: Sequence[str]
    limits: Mapping[str, float]


def _weight_lookup_keys(ngram: Column, order: int) -> list[Column]:
    """Return the join keys for the discounted probability and backoff of `ngram` at `order`."""
    key = (
        ngram
        if order == _NGRAM_ORDER
        else ngram.bitwiseAND((1 << _SYMBOL_BITS * order) - 1)
    )
    keys = {order: key, -order: shiftrightunsigned(key, _SYMBOL_BITS)}
    return [
        struct(lit(slot).alias("slot"), col.alias("key")) for slot, col in keys.items()
    ]


def _fit_stored_models(
    counts: DataFrame, count_col: str
) -> tuple[DataFrame, list[str]]:
    """Fit the distributed equivalent of `KneserNey` for each language.

    Returns a table with one `weight` per `lang`, `slot` and `key`, and the sorted languages.
    """
    ngrams = counts.select("lang", "gram", F.col(count_col).alias("n")).filter("n > 0")
    languages = sorted(lang for (lang,) in ngrams.select("lang").distinct().collect())
    n1 = count_if(F.col("n") == 1)
    n2 = count_if(F.col("n") == 2)
    weight_dfs = []
    with interim_tables(counts.sparkSession) as store:
        for order in range(_NGRAM_ORDER, 0, -1):
            ngram_key, context_key = _weight_lookup_keys(F.col("gram"), order)
            if order < _NGRAM_ORDER:
                by_suffix = ngrams.groupBy("lang", ngram_key["key"].alias("gram"))
                ngrams = store(by_suffix.agg(count("*").alias("n")))
            discounts = ngrams.groupBy("lang").agg(
                ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("d")
            )
            # Window partitions are bounded: each context has at most one row per symbol.
            context_window = Window.partitionBy("lang", "context")
            total = F.sum("n").over(context_window)
            rows = ngrams.join(broadcast(discounts), "lang").withColumn(
                "context", context_key
            )
            discounted_prob = (F.col("n") - F.col("d")) / total
            backoff = first("d") * count("*") / F.sum("n")
            weight_dfs += [
                rows.select(
                    "lang", ngram_key.alias("entry"), discounted_prob.alias("weight")
                ),
                rows.groupBy("lang", F.col("context").alias("entry")).agg(
                    backoff.alias("weight")
                ),
            ]
        weights = reduce(DataFrame.unionByName, weight_dfs).select(
            "lang", "entry.*", "weight"
        )
        return materialize(weights), languages


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _extract_ngrams_by_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            strings = texts.to_pylist()
            keys, counts = extract_character_ngrams(strings)
            has_letter = pa.array(_have_letters(strings))
            text_indices = np.repeat(np.arange(len(texts)), counts)
            ngrams = pa.table({"owner": text_indices, "gram": keys.view(np.int64)})
            ngrams = ngrams.group_by(["owner", "gram"], use_threads=False)
            for chunk in ngrams.aggregate([([], "count_all")]).to_batches():
                yield pa.record_batch(
                    {
                        "digest": batch["digest"][offset:].take(chunk["owner"]),
                        "has_letter": has_letter.take(chunk["owner"]),
                        "gram": chunk["gram"],
                        "n": chunk["count_all"],
                    }
                )
            offset += len(texts)


def _cross_entropies_by_join(
    texts: DataFrame, weights: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Compute each distinct text's cross-entropies by joining its n-grams with `weights`.

    Returns one row per `digest` with the mean `bits` per language, the symbol count `n` and
    `has_letter`. Texts with no symbols are omitted.
    """
    orders = range(1, _NGRAM_ORDER + 1)
    lang_indices = range(len(languages))
    join_keys = array(
        *(key for order in orders for key in _weight_lookup_keys(F.col("gram"), order))
    )

    def get_weight(slot: int, default: float) -> Column:
        return coalesce(
            F.max(when(F.col("slot") == slot, F.col("weight"))), lit(default)
        )

    prob = lit(2.0**-_SYMBOL_BITS)
    for order in orders:
        prob = get_weight(order, 0.0) + get_weight(-order, 1.0) * prob
    entropies = (
        F.sum(F.col("n") * F.col("bits")[i]) / F.sum("n") for i in lang_indices
    )

    with interim_tables(texts.sparkSession) as store:
        ngrams = store(
            texts.distinct()
            .select(_digest("text").alias("digest"), "text")
            .mapInArrow(
                _extract_ngrams_by_text,
                "digest binary, has_letter boolean, gram long, n long",
            )
        )
        # Every language has a backoff for the empty context, so each n-gram is scored in all of them.
        ngram_bits = store(
            ngrams.select("gram")
            .distinct()
            .select("gram", inline(join_keys))
            .join(weights, ["slot", "key"])
            .groupBy("gram", "lang")
            .agg((-log2(prob)).alias("bits"))
            .groupBy("gram")
            .agg(sort_array(collect_list(struct("lang", "bits")))["bits"].alias("bits"))
        )
        return materialize(
            ngrams.join(ngram_bits, "gram")
            .groupBy("digest", "has_letter")
            .agg(array(*entropies).alias("bits"), F.sum("n").alias("n"))
        )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["lang", "calibrates"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for texts in iter_text_slices(batch["text"].filter(in_group)):
                keys, _ = extract_character_ngrams(texts.to_pylist())
                ngrams, counts = pc.value_counts(
                    pa.array(keys.view(np.int64))
                ).flatten()
                labels = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                yield pa.record_batch({**labels, "gram": ngrams, "count": counts})


def _aggregate_ngram_counts(examples: DataFrame) -> DataFrame:
    """Aggregate `count` by `lang` and `gram`; `fitting_count` excludes the calibration fold."""
    fitting_count = F.sum(when(F.col("calibrates"), 0).otherwise(F.col("count")))
    return (
        examples.mapInArrow(_count_batch_ngrams, _NGRAM_COUNTS_SCHEMA)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"), fitting_count.alias("fitting_count"))
    )


def _fit_local_models(ngrams: pa.Table, count_col: str) -> dict[str, KneserNey]:
    observed = ngrams.filter(pc.field(count_col) > 0)
    languages = sorted(pc.unique(observed["lang"]).to_pylist())
    tables = (observed.filter(pc.field("lang") == lang) for lang in languages)
    return {
        lang: KneserNey(
            table["gram"].to_numpy().view(np.uint64), table[count_col].to_numpy()
        )
        for lang, table in zip(languages, tables)
    }


def _compute_rejection_thresholds(
    entropies: DataFrame, languages: Sequence[str], false_rejection_rate: float
) -> dict[str, float]:
    """Compute the cross-entropy rejection threshold for each language.

    The threshold is the midpoint between the medians for the language's texts and for the same
    texts reversed, a proxy for an unknown language. It is raised if it would otherwise reject more
    than `false_rejection_rate` of the language's texts.
    """
    lang_idx = array_position(lit(list(languages)), F.col("lang")).cast("int") - 1
    midpoint = (percentile_approx("own", 0.5) + percentile_approx("foreign", 0.5)) / 2
    return dict(
        entropies.select(
            "lang", *(F.get(name, lang_idx).alias(name) for name in ("own", "foreign"))
        )
        .filter("own > 0")
        .groupBy("lang")
        .agg(greatest(midpoint, percentile_approx("own", 1 - false_rejection_rate)))
        .collect()
    )


def _calibrate_thresholds(
    holdout: DataFrame, models: Mapping[str, KneserNey], false_rejection_rate: float
) -> dict[str, float]:
    if not models:
        return {}

    def score_both_directions(texts: pa.Array) -> pa.Array:
        forward_bits, _ = _cross_entropies(models, texts.to_pylist())
        reversed_bits, _ = _cross_entropies(models, pc.utf8_reverse(texts).to_pylist())
        return struct_array(
            own=pa.array(list(forward_bits)), foreign=pa.array(list(reversed_bits))
        )

    entropies = apply_text_udf(
        score_both_directions, "own array<double>, foreign array<double>"
    )
    scored = holdout.select("lang", entropies.alias("bits")).select("lang", "bits.*")
    return _compute_rejection_thresholds(scored, list(models), false_rejection_rate)


def _calibrate_thresholds_by_join(
    holdout: DataFrame,
    weights: DataFrame,
    languages: Sequence[str],
    false_rejection_rate: float,
) -> dict[str, float]:
    if not languages:
        return {}
    variants = {"own": F.col("text"), "foreign": reverse("text")}
    texts = holdout.select(explode(array(*variants.values())).alias("text"))
    entropies = _cross_entropies_by_join(texts, weights, languages).select(
        "digest", "bits"
    )
    scored = holdout.select(
        "lang", *(_digest(variants[name]).alias(f"{name}_digest") for name in variants)
    )
    for name in variants:
        scored = scored.join(entropies.toDF(f"{name}_digest", name), f"{name}_digest")
    return _compute_rejection_thresholds(scored, languages, false_rejection_rate)


def fit_language_models(
    training_df: DataFrame,
    *,
    false_rejection_rate: float = 0.001,
    max_grams: int = 2_000_000,
) -> LanguageModels | StoredLanguageModels:
    """Fit language models on the full `text` of every row with a non-null `lang`.

    Rejection thresholds are calibrated on a one-eighth holdout, using models fitted on the rest.
    The final models use all texts, without n-gram pruning. Models with at most `max_grams` n-grams
    in total are sent to each task. Larger models are materialized as a table, which gives the same
    predictions but is slower.
    """
    examples = training_df.filter(isnotnull("lang")).select(
        F.col("lang").cast("string"),
        (xxhash64("text") % _CALIBRATION_FOLDS == 0).alias("calibrates"),
        sanitized_text().alias("text"),
    )
    holdout = examples.filter("calibrates")
    with interim_tables(training_df.sparkSession) as store:
        counts = store(_aggregate_ngram_counts(examples))
        if counts.count() > max_grams:
            calibration_models = _fit_stored_models(counts, "fitting_count")
            thresholds = _calibrate_thresholds_by_join(
                holdout, *calibration_models, false_rejection_rate
            )
            return StoredLanguageModels(
                *_fit_stored_models(counts, "count"), thresholds
            )
        ngrams = counts.toArrow()
    thresholds = _calibrate_thresholds(
        holdout, _fit_local_models(ngrams, "fitting_count"), false_rejection_rate
    )
    return LanguageModels(_fit_local_models(ngrams, "count"), thresholds)


def _predict_by_join(documents: DataFrame, models: StoredLanguageModels) -> DataFrame:
    """Return `documents` with the full prediction struct in `lang_pred`."""
    languages = models.languages
    thresholds = models.limits

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies = (
                batch["bits"].flatten().to_numpy().reshape(len(batch), len(languages))
            )
            text_stats = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("n", "has_letter")
            )
            predictions = _build_predictions(
                languages, thresholds, entropies, *text_stats
            )
            yield pa.record_batch({"digest": batch["digest"], "verdict": predictions})

    texts = documents.select(sanitized_text().alias("text"))
    schema = (
        StructType()
        .add("digest", "binary")
        .add("verdict", StructType.fromDDL(to_ddl(_PREDICTION_SCHEMA)))
    )
    predictions = _cross_entropies_by_join(texts, models.weights, languages).mapInArrow(
        predict_batches, schema
    )
    defaults = zip(_PREDICTION_SCHEMA.items(), (UNDETERMINED, 0, None, True))
    fallback = struct(
        *(lit(value).cast(dtype).alias(name) for (name, dtype), value in defaults)
    )
    return (
        documents.join(
            predictions, _digest(sanitized_text()) == predictions["digest"], "left"
        )
        .withColumn("lang_pred", coalesce(predictions["verdict"], fallback))
        .drop(predictions["digest"], predictions["verdict"])
    )


def identify_languages(
    documents: DataFrame, models: LanguageModels | StoredLanguageModels
) -> DataFrame:
    """Add four prediction columns to `documents`, replacing any columns with the same names.

    lang_pred        the language with the lowest cross-entropy; ties go to the first by name
    score            confidence from 0 to 1, relative to the other trained languages
    bits_per_char    the cross-entropy under the predicted language
    rejected         whether it exceeds that language's threshold, suggesting an unknown language

    Only `text` is read, without truncation, and only `StoredLanguageModels` require a shuffle.
    Texts that are null or contain no letters are labelled `und` with score 0 and rejected, as are
    all texts if no language was trained. Duplicate rows each get a prediction, and empty input
    produces empty output.
    """
    if isinstance(models, StoredLanguageModels):
        scored = _predict_by_join(documents, models)
    else:
        scored = documents.withColumn(
            "lang_pred", apply_text_udf(models.judge, to_ddl(_PREDICTION_SCHEMA))
        )
    return scored.withColumns(
        {name: F.col("lang_pred")[name] for name in _PREDICTION_SCHEMA}
    )
