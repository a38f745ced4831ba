"""Test the toxicity classifier, using synthetic words in place of real insults."""

import random

import pytest

from linkrank.llm.sampling import labelled_sample
from linkrank.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)
from tests.support import collect_by_key, make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, is_toxic, suffixes=("ba", "ke", "di", "fo")):
    rng = random.Random(seed)
    words = generate_text(seed, rng.choice([10, 80, 300])).split()
    for _ in range(is_toxic * (2 + len(words) // 50)):
        position = rng.randrange(len(words))
        words.insert(position, rng.choice(["grubz", "knarx"]) + rng.choice(suffixes))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, text(doc_id, doc_id % 6 == 0)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 400),
        rows[0],
        (None, "no id"),
        (500, "é" * 2_000_000),
    ]
    labels += [
        (500, 0),
        (400, 1),
        (401, 0),
        (402, None),
        (403, 7),
        (999, 1),
        (None, 1),
        labels[0],
    ]
    return fit_toxicity(documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels))


def test_classifies_held_out_texts_with_unseen_suffixes(spark, model):
    rows = [
        (doc_id, text(doc_id, doc_id % 3 == 0, ("gu", "la", "ba")))
        for doc_id in range(1000, 1300)
    ]
    predictions = collect_by_key(score_toxicity(documents(spark, rows), model))
    assert all(
        0 <= score <= 1 and flag == (score >= 0.5)
        for score, flag in predictions.values()
    )
    assert sum(
        predictions[doc_id][1] == (doc_id % 3 == 0) for doc_id, _ in rows
    ) >= 0.98 * len(rows)


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, generate_text(0, 50_000)),
    ]
    docs = documents(
        spark, [*non_toxic_rows, (21, generate_text(0, 50_000) + " GRUBZBA!" * 1500)]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(non_toxic_rows)
    assert docs.filter("doc_id < 3").select(model.margin()).distinct().collect() == [
        (0.0,)
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, text(1, True)), (2, text(2, True)), (3, None)])
    untrained_model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs, untrained_model).count() == 3
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0


def test_sample_is_bounded_and_favours_rare_labels(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'w' AS text", "id < 40 AS label"
    )
    sample = labelled_sample(docs, docs, 200).rows
    label_counts = sample.groupBy("label", "population").count()
    assert collect_by_key(label_counts) == {True: (40, 40), False: (2960, 160)}
