import pytest

from linkrank.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)
from tests.support import collect_by_key

SYLLABLES = {
    "aa": "ba ke di fo gu la",
    "bb": "ba ke schö zu lich ei",
    "cc": "ба ке ди фо ba",
}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["bb"] * 20 + ["aa"] * 15 + ["cc"] * 5
    rows = [
        (i, generate_text(i, 150, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    # A word that is spelled like one language but belongs to another.
    rows += [
        (50, "schöschözulichei " * 5, "aa"),
        rows[0],
        (51, None, "aa"),
        (52, "zzz", None),
    ]
    rows += [(None, "zzz", "dd"), (60, "б" * 10**6, "cc")]
    return fit_languages(documents(spark, rows))


def predict(spark, model, texts):
    predictions = collect_by_key(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert all(0 <= score <= 1 for _, score in predictions.values())
    return [predictions[i][0] for i in range(len(texts))]


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 40
    texts = [
        generate_text(1000 + i, 8, SYLLABLES[lang]).title()
        for i, lang in enumerate(languages)
    ]
    assert predict(spark, model, texts) == languages


def test_known_words_take_precedence_over_character_features(spark, model):
    texts = ["Schöschözulichei!", "schöschözulicheizu", "gufogudifodila", "qöq", "qфq"]
    assert predict(spark, model, texts) == ["aa", "bb", "aa", "bb", "cc"]


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 60_000, SYLLABLES["bb"])
    )
    assert predict(spark, model, [text]) == ["bb"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "™ Ⅳ ́"]
    has_letters = [any(map(str.isalpha, text or "")) for text in texts]
    assert [lang != "und" for lang in predict(spark, model, texts)] == has_letters
    assert predict(spark, model, ["日本語"]) == ["bb"]


def test_duplicate_rows_and_empty_inputs(spark, model):
    rows = [(1, "bake"), (1, "bake"), (None, "bake")]
    untrained_model = fit_languages(documents(spark, []))
    actual = identify_languages(documents(spark, rows), untrained_model).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, "und", 0.0) for doc_id, _ in rows
    )
    assert identify_languages(documents(spark, []), model).count() == 0
