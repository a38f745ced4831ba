import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm.decontamination import SearchConfig, drop_contaminated, find_leaks
from linkrank.llm.edit_search import best_matches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import make_df


def benchmark(spark, items):
    return with_clashing_columns(make_df(spark, "item_id long, text string", items))


def min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["changed"], [words[i], "added"]])
    return words


def test_best_matches_agrees_with_reference_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(3, size=(200, 7))
    texts = rng.integers(3, size=(200, 12))
    for pattern, text, match in zip(
        patterns, texts, best_matches(patterns, texts).T, strict=True
    ):
        edits, start, end = match
        assert (
            edits
            == min_edit_distance(pattern, text)
            == min_edit_distance(pattern, text[start:end])
        )


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [generate_text(seed, rng.randint(8, 70)).split() for seed in range(40)]
    rows, expected = [], set()
    for doc_id in range(600):
        item = items[doc_id % 40]
        max_edits = len(item) // 5
        leak = apply_random_edits(
            item, rng.choice([0, max_edits, max_edits, 3 * max_edits]), rng
        )
        prefix, suffix = (
            generate_text(1000 + 2 * doc_id + n, rng.choice([0, 20])).split()
            for n in (0, 1)
        )
        rows.append((doc_id, " ".join(prefix + leak + suffix)))
        if (edits := min_edit_distance(item, prefix + leak + suffix)) <= max_edits:
            expected.add((doc_id, doc_id % 40, edits))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(
        documents(spark, rows), benchmark_df, SearchConfig(block_words=900)
    )
    actual = {tuple(row[:3]) for row in leaks_df.collect()}
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)
    assert all(edits for _, _, edits in expected - actual)


def test_detects_items_with_contiguous_edits_at_any_position(spark):
    # The benchmark items and their edited variants are synthetic.
    items = {
        length: [f"w{length}x{i}" for i in range(length)] for length in range(5, 81)
    }
    rows, expected = [], {}
    for length, item in items.items():
        max_edits, middle = length // 5, length // 2
        variants = {
            "no start": item[max_edits:],
            "no end": item[:-max_edits],
            "neither": item[max_edits // 2 :][: length - max_edits],
            "no middle": item[:middle] + item[middle + max_edits :],
            "other start": ["changed"] * max_edits + item[max_edits:],
            "longer": item[:middle] + ["added"] * max_edits + item[middle:],
        }
        for kind, variant in variants.items():
            for padding in ([], generate_text(length, 20).split()):
                expected[len(rows), length, max_edits] = kind
                rows.append((len(rows), " ".join(padding + variant + padding)))
    benchmark_df = benchmark(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    docs_df = documents(spark, rows)
    actual = {tuple(row[:3]) for row in find_leaks(docs_df, benchmark_df).collect()}
    assert Counter(kind for leak, kind in expected.items() if leak not in actual) == {}
    assert actual == expected.keys()
    assert drop_contaminated(docs_df, benchmark_df).count() == 0


@pytest.mark.parametrize("edit_share", [0, 0.2, 0.4])
def test_leaks_match_brute_force_on_repetitive_texts(spark, edit_share):
    rng = random.Random(1)
    config = SearchConfig(edit_share=edit_share)
    items = [rng.choices("abc", k=rng.randint(5, 25)) for _ in range(30)]
    texts = [rng.choices("abc", k=rng.randint(0, 50)) for _ in range(80)]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_edit_distance(item, text)) <= config.budget(len(item))
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    actual = find_leaks(
        docs_df, benchmark(spark, enumerate(map(" ".join, items))), config
    ).collect()
    assert expected and sorted(row[:3] for row in actual) == expected
    for doc_id, item_id, edits, start, end in actual:
        assert min_edit_distance(items[item_id], texts[doc_id][start:end]) == edits


def test_short_items_match_whole_documents_and_whole_lines(spark):
    # The questions are synthetic.
    benchmark_df = benchmark(spark, [(1, "Who sank Zorbia?"), (2, "Why?"), (3, "?!")])
    contaminated = [
        (1, "WHO SANK ZORBIA"),
        (2, "A quiz\r\n- Who sank Zorbia?\rWhy?\nNobody knows."),
    ]
    contaminated += [(3, "Who sank\nZorbia?")]
    clean = [
        (4, "Ask who sank Zorbia"),
        (5, "Who sank Zorbia, and why?"),
        (6, "Who sank it?"),
    ]
    clean += [(7, "Who sank"), (8, "Zorbia?"), (9, "?!"), (10, ""), (11, None)]
    docs_df = documents(spark, contaminated + clean).coalesce(1)
    expected = [(1, 1, 0, 0, 3), (2, 1, 0, 2, 5), (2, 2, 0, 5, 6), (3, 1, 0, 0, 3)]
    for config in (SearchConfig(), SearchConfig(edit_share=0.4)):
        assert (
            to_sorted_tuples(find_leaks(docs_df, benchmark_df, config).collect())
            == expected
        )
    clean_df = drop_contaminated(docs_df, benchmark_df).select("doc_id", "text")
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(clean)


def test_edge_case_documents_and_benchmark_items(spark):
    item = "Die Straße ist lang, und the road goes ever on."
    long_item = generate_text(7, 400)
    items = [(1, item), (1, item), (2, item.upper()), (None, item), (3, long_item)]
    items += [(4, None), (5, ""), (6, "one"), (7, "日本語のテキストです")]
    clean = [(i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:8]) if text != "one"]
    clean += [(9, "only one of many"), (None, "fine"), (20, "same id, other text")]
    clean += [(30, "Die Straße ist lang, und"), (31, "the road goes ever on.")]
    variant = "a b DIE STRASSE\nist lang!! und the “road” goes ever on"
    contaminated = [
        (20, variant),
        (20, variant),
        (21, generate_text(8, 60_000) + " " + long_item),
    ]
    contaminated += [(None, "これは日本語のテキストです。"), (3, "one"), (3, "one")]
    docs_df = documents(spark, clean + contaminated).coalesce(1)
    benchmark_df = benchmark(spark, items)
    expected = [(20, item_id, 0, 2, 12) for item_id in (1, 2, None)]
    expected += [(21, 3, 0, 60_000, 60_080), (None, 7, 0, 3, 13), (3, 6, 0, 0, 1)]
    assert to_sorted_tuples(
        find_leaks(docs_df, benchmark_df).collect()
    ) == to_sorted_tuples(expected)
    for config in (SearchConfig(), SearchConfig(block_words=200)):
        clean_df = drop_contaminated(docs_df, benchmark_df, config)
        assert clean_df.columns == docs_df.columns
        assert to_sorted_tuples(
            clean_df.select("doc_id", "text").collect()
        ) == to_sorted_tuples(clean)


def test_empty_inputs(spark):
    docs_df = documents(spark, [(1, generate_text(1, 30))])
    benchmark_df = benchmark(spark, [(1, generate_text(1, 30))])
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 1
    assert drop_contaminated(documents(spark, [(1, None)]), benchmark_df).count() == 1
