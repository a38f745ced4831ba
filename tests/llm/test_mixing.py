import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import mixing
from linkrank.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, tokens, to_sorted_tuples


def corpus():
    rng = random.Random(0)
    sources = rng.choices(["B", "a", "é", "", None], [8, 30, 8, 1, 3], k=2500)
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [(9000 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[0],
        rows[0],
        (None, "no id", None, "B"),
        (9100, None, None, "void"),
    ]


def totals(rows, get_value):
    sums = Counter()
    for row in rows:
        sums[row.source] += get_value(row)
    return sums


def test_caps_targets_and_redistributes_excess(spark):
    # With a 1,500-word budget, A is capped first, then B; c and null split the remainder 1:5.
    sizes = {"A": 100, "B": 140, "c": 300, None: 460}
    rows = [
        (i, "w " * size, None, source) for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        documents(spark, rows), cyclic_weights(5, 2, 1), scale=1.5
    ).collect()
    expected = {"A": 200, "B": 280, "c": 170, None: 850}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


def test_mix_balances_word_and_document_counts_deterministically(spark):
    rows = corpus()
    options = {"weights": cyclic_weights(5, 2, 1), "scale": 1.5, "block_units": 100}
    docs_df = documents(spark, rows)
    plan = plan_mix(docs_df, **options).collect()
    assert to_sorted_tuples((row.doc_id, row.size) for row in plan) == to_sorted_tuples(
        (row[0], len(tokens(row[1]))) for row in rows
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in plan
    )
    input_words = totals(plan, lambda row: row.size)
    sampled_words = totals(plan, lambda row: row.taken)
    input_docs = totals(plan, lambda row: 1)
    sampled_docs = totals(plan, lambda row: row.copies)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(input_words.values()))
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= 0.002 * target
        assert (
            abs(
                sampled_docs[source]
                - input_docs[source] * target / max(input_words[source], 1)
            )
            <= 4
        )

    mixed_df = mix_sources(documents(spark, rows[::-1]).repartition(5), **options)
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id,) for row in plan for _ in range(row.copies)]
    assert to_sorted_tuples(mixed_df.select("doc_id").collect()) == to_sorted_tuples(
        expected
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(0, 40, 90))
    balancing_vars = np.column_stack([sizes, np.ones(90)])
    trials = np.full((1500, 90), 0.3)
    for inclusion_probs in trials:
        mixing._run_flight_phase(inclusion_probs, balancing_vars, 12, rng)
    assert np.allclose(trials @ balancing_vars, 0.3 * balancing_vars.sum(axis=0))
    assert np.count_nonzero(trials % 1, axis=1).max() <= 12
    assert np.abs(trials.mean(axis=0) - 0.3).max() < 0.05


def test_excludes_sources_without_weight(spark):
    rows = [(i, "a b c", None, source) for i, source in enumerate(["x", "y", None] * 4)]
    mixed_df = mix_sources(documents(spark, rows), named_weights({"x": 1}), scale=1.0)
    assert Counter(row.source for row in mixed_df.collect()) == {"x": 8}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), cyclic_weights(1)).count() == 0
