"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {codepoint: codepoint + 32 for codepoint in range(ord("A"), ord("Z") + 1)}

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "node",
    "label",
    "score",
    "size",
    "count",
    "fingerprint",
    "digest",
    "copies",
    "rows",
    "words",
    "passage",
    "trained",
    "position",
    "part",
    "place",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS ",
    "12 345 !!! ...",
    "no break spaces\x1c\x85 and a \x00 byte",
    "ÉCOLE école école ́ Straße ΟΔΟΣ İ",
    "日本語のテキスト 😀 <|endoftext|>it's",
    "x" * 5000,
]


def generate_text(seed, num_words, syllables="ba ke di fo gu la me ni po ru"):
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokens(text):
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus clashing columns."""
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
    return with_clashing_columns(docs_df)


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def min_component_ids(ids, has_edge):
    """Return the minimum ID in each index's connected component, given ``has_edge(i, j)``."""
    components = [{i} for i in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        min((ids[i] for i in members if ids[i] is not None), default=None)
        for members in components
    ]
