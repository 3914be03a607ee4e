import random

import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.toxicity import WINDOW_WORDS, fit_toxicity_model, score_toxicity
from meterlake.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tests.support import collect_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
# Synthetic placeholders for real insults.
INSULTS = ["grub", "snorf", "blatherwick", "zog", "fumblenut", "krell"]


def generate_toxic_text(seed, num_words=90):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data that includes edge cases and near-duplicates of one toxic text."""
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 90))
        for n in range(400)
    ]
    rows += [(n, f"{generate_toxic_text('family')} {n}") for n in range(400, 480, 4)]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(9001, 1), (9002, 0), (9005, None), (None, 1)]
    df = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    return fit_toxicity_model(
        df, create_small_df(spark, labels * 2, LABEL_SCHEMA), max_examples=500
    )


def test_classifies_unseen_toxic_and_clean_texts(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 90))
        for n in range(1000, 1100)
    ]

    scored_df = score_toxicity(documents(spark, rows), model)

    assert collect_tuples(scored_df, "doc_id", "predicted") == [
        (n, n % 2) for n, _ in rows
    ]
    assert scored_df.columns.count(
        "score"
    ) == 1 and "Exchange" not in get_executed_plan(scored_df)


def test_flags_final_window_and_matches_whole_words_only(spark, model):
    text_ending_in_insults = "fine " * 100 * WINDOW_WORDS + "“ZOG”, Krell!"
    rows = [(1, text_ending_in_insults), (2, "grubs unsnorf blather zogzog")]

    scored_df = score_toxicity(documents(spark, rows), model)

    assert collect_tuples(scored_df, "doc_id", "flagged_windows") == [
        (1, [100]),
        (2, []),
    ]


def test_scores_every_edge_case_row(spark, model):
    scored_rows = collect_tuples(
        score_toxicity(documents(spark, EDGE_CASE_DOCUMENTS), model),
        "score",
        "predicted",
    )

    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score < 0.5 and predicted == 0 for score, predicted in scored_rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]], ids=["none", "one class"])
def test_flags_nothing_when_a_label_class_is_missing(spark, labels):
    df = documents(spark, [(1, generate_toxic_text(1)), (2, generate_text(2, 20))])

    scored_df = score_toxicity(
        df, fit_toxicity_model(df, create_small_df(spark, labels, LABEL_SCHEMA))
    )

    assert collect_tuples(scored_df, "predicted", "flagged_windows") == [(0, [])] * 2


def test_scores_are_calibrated_to_class_prior_before_sampling(spark):
    # 10% of texts are labelled toxic, and no word is predictive of the label.
    df = documents(spark, [(n, f"w{n} x{n} y{n}") for n in range(3000)])
    labels_df = create_small_df(
        spark, [(n, int(n % 10 == 0)) for n in range(3000)], LABEL_SCHEMA
    )

    scored_df = score_toxicity(df, fit_toxicity_model(df, labels_df, max_examples=100))

    assert scored_df.first().score == pytest.approx(0.1, abs=0.03)


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }

    held_out = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()

    toxic_preds, clean_preds = (
        [r.predicted for r in held_out if labels.get(r.doc_id) == n] for n in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01
