from collections import Counter

import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.language_id import (
    KneserNey,
    extract_character_ngrams,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tests.support import collect_tuples

# Syllables for a second synthetic language.
OTHER_LANGUAGE_SYLLABLES = ("sch", "ung", "ber", "ei", "ach", "tz", "ö", "keit")


def gram(text):
    return int.from_bytes(text.encode("utf-16-be"), "big")


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_ngrams_ignore_case_and_collapse_non_letters_to_one_space():
    keys, counts = extract_character_ngrams(["Ab, 12 c", "", "!", "É"])

    assert counts.tolist() == [5, 0, 0, 2]
    assert keys.tolist() == [
        *map(gram, ["   a", "  ab", " ab ", "ab c", "b c ", "   é", "  é "])
    ]


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    text = generate_text(1, 300)
    padded = f"   {text} "
    counts = Counter(padded[start : start + 4] for start in range(len(padded) - 3))
    model = KneserNey(
        *np.unique(extract_character_ngrams([text])[0], return_counts=True)
    )
    query_ngrams = [*counts, "kalz", "zzka", "zzzz"]

    probabilities = 2.0 ** -model.bits(np.array([*map(gram, query_ngrams)], np.uint64))

    assert probabilities == pytest.approx(
        [reference_kneser_ney_probability(counts, ngram) for ngram in query_ngrams],
        rel=1e-5,
    )
    kal_continuations = np.uint64(gram("kal\0")) + np.arange(1 << 16, dtype=np.uint64)
    assert (2.0 ** -model.bits(kal_continuations)).sum() == pytest.approx(1, rel=1e-5)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, generate_text(n, 80), "aa") for n in range(40)]
    rows += [
        (n, generate_text(n, 80, OTHER_LANGUAGE_SYLLABLES), "bb") for n in range(40, 80)
    ]
    return documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])


def test_classifies_edge_cases_and_unknown_languages_without_shuffle(spark, labelled):
    rows = [
        (1, generate_text("new", 30, OTHER_LANGUAGE_SYLLABLES).upper()),
        (
            2,
            generate_text("start", 100, OTHER_LANGUAGE_SYLLABLES)
            + " "
            + generate_text("rest", 3000),
        ),
        (3, "Это совсем другой язык"),
        (4, "quixotic jazz with fjords and gypsy hymns"),
    ]
    df = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])

    result = identify_languages(df, fit_language_models(labelled))

    predictions = collect_tuples(result, "doc_id", "lang_pred", "rejected", "score")
    by_id = {doc_id: (lang, rejected) for doc_id, lang, rejected, _ in predictions}
    assert len(predictions) == df.count() and all(
        0 <= row[-1] <= 1 for row in predictions
    )
    assert [by_id[n] for n in (1, 2, 9005, 9007)] == [
        ("bb", False),
        *[("aa", False)] * 3,
    ]
    assert all(by_id[n][0] != "und" and by_id[n][1] for n in (3, 4, 9006))
    assert {by_id[n] for n in range(9001, 9005)} == {("und", True)}
    assert result.columns.count("score") == 1 and "Exchange" not in get_executed_plan(
        result
    )


def test_stored_models_distinguish_languages_and_break_ties_by_name(spark, labelled):
    relabelled_df = labelled.filter("lang = 'bb'").replace("bb", "ab", "lang")
    models = fit_language_models(labelled.union(relabelled_df), max_grams=600)
    df = documents(
        spark,
        [
            (1, generate_text("x", 50)),
            (2, generate_text("y", 50, OTHER_LANGUAGE_SYLLABLES)),
        ],
    )

    result = identify_languages(df, models)

    assert collect_tuples(result, "doc_id", "lang_pred") == [(1, "aa"), (2, "ab")]


def test_models_too_large_to_broadcast_give_same_predictions(spark, labelled):
    rows = [
        (1, generate_text("x", 50)),
        (2, generate_text("y", 3, OTHER_LANGUAGE_SYLLABLES)),
        (3, "Это"),
        (4, "\u0301"),
        (5, "한국어"),
    ]
    df = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    training_df = labelled.union(
        documents(spark, [(80, "한국어 한글", "aa"), (81, "Это язык", "cc")])
    )

    broadcast_models = fit_language_models(training_df)
    stored_models = fit_language_models(training_df, max_grams=600)
    broadcast_result = identify_languages(df, broadcast_models)
    join_result = identify_languages(df, stored_models)

    assert stored_models.limits == pytest.approx(broadcast_models.limits, rel=1e-5)
    assert join_result.dtypes == broadcast_result.dtypes
    sorted_results = (
        result.orderBy("doc_id", "text").collect()
        for result in (join_result, broadcast_result)
    )
    for actual, expected in zip(*sorted_results, strict=True):
        expected_approx = [
            pytest.approx(x, rel=1e-5) if isinstance(x, float) else x for x in expected
        ]
        assert list(actual) == expected_approx


def test_empty_training_set_predicts_undetermined(spark):
    models = fit_language_models(documents(spark, []))

    result = identify_languages(documents(spark, [(1, "words")]), models)

    assert collect_tuples(result, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]
    assert identify_languages(documents(spark, []), models).collect() == []


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_dir
):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }

    predictions = queries.document_languages(spark, sample_dir).collect()

    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97
    assert np.mean([row.rejected for row in held_out]) <= 0.02
