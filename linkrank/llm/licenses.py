"""Licence detection by matching digests of canonicalised text.

Canonicalisation removes differences in case, punctuation, whitespace, list numbering, copyright
lines and equivalent spellings. The SHA-256 digest of the result is hash-joined against a catalogue,
so a match requires the entire licence text, word for word.

In addition to the full document, every span of complete lines with the same prefix and length as a
catalogue entry is looked up. This also detects licences in headers and footers.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from linkrank.llm.license_texts import known_licenses
from linkrank.llm.text import map_text_batches, tokenize_normalized, string_bytes
from linkrank.plans.lineage import store

# Maps word variants to a canonical form. "and" is dropped because "&" is stripped as punctuation.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "and": "",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"^[^\pL\pN]*"
_COPYRIGHT_LINE = rf"(?i){_LINE_PREFIX}(copyright\b|©|\(c\)\s*\d{{4}})"
# A wrapped line of the licence body can also start with the word "copyright".
_COPYRIGHT_IN_PROSE = (
    rf"(?i){_LINE_PREFIX}copyright(\s*$|[,.;\"”]|\s+(notice|holder|owner|law|licen[cs]e|interest"
    r"|statement|disclaimer|permission|and|or|in|on|of|to|for|is)s?\b)"
)
_LIST_NUMBER = rf"(?i){_LINE_PREFIX}(\d\d?|[a-z])[.)]\s"
_PREFIX_BYTES = 8


def _canonicalize(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated canonical texts and the byte offsets of each line and each text."""
    lines_by_text = pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    lines = lines_by_text.flatten()
    is_copyright_notice = pc.and_not(
        pc.match_substring_regex(lines, _COPYRIGHT_LINE),
        pc.match_substring_regex(lines, _COPYRIGHT_IN_PROSE),
    )
    lines = pc.if_else(is_copyright_notice, "", lines)
    words = tokenize_normalized(pc.replace_substring_regex(lines, _LIST_NUMBER, ""))
    variant_ids = pc.index_in(words.vocabulary, pa.array(list(EQUIVALENT_WORDS)))
    canonical_vocab = pc.coalesce(
        pa.array(list(EQUIVALENT_WORDS.values())).take(variant_ids), words.vocabulary
    )
    data, word_offsets = string_bytes(canonical_vocab.take(words.codes))
    line_offsets = word_offsets[lengths_to_offsets(words.counts)]
    return (
        data,
        line_offsets,
        line_offsets[lengths_to_offsets(lines_by_text.value_lengths().to_numpy())],
    )


def _describe(texts: pa.Array) -> pa.Array:
    data, _, offsets = _canonicalize(texts)
    canonical_texts = [data[start:end] for start, end in pairwise(offsets)]
    return to_struct_array(
        digest=pa.array(
            [sha256(text).hexdigest() for text in canonical_texts], pa.string()
        ),
        opening=pa.array(
            [text[:_PREFIX_BYTES] for text in canonical_texts], pa.binary()
        ),
        length=np.diff(offsets),
    )


def _candidate_digests(texts: pa.Array, lengths: dict[bytes, list[int]]) -> pa.Array:
    """Return each text's digest, followed by the digests of its candidate licence spans."""
    data, line_offsets, offsets = _canonicalize(texts)
    digests_by_text = [
        {sha256(data[start:end]).hexdigest(): None} for start, end in pairwise(offsets)
    ]
    line_boundaries = set(line_offsets.tolist())
    for start in line_boundaries:
        for length in lengths.get(data[start : start + _PREFIX_BYTES], ()):
            if start + length in line_boundaries:
                text_idx = np.searchsorted(offsets, start, "right") - 1
                if start + length <= offsets[text_idx + 1]:
                    digests_by_text[text_idx][
                        sha256(data[start : start + length]).hexdigest()
                    ] = None
    flat_digests = pa.array(
        [digest for digests in digests_by_text for digest in digests], pa.string()
    )
    return to_list_array(
        flat_digests, np.array([len(digests) for digests in digests_by_text])
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``(license, text)`` for common licences, their headers and their one-line notices."""
    identifiers, texts = zip(*known_licenses(), strict=True)
    return spark.createDataFrame(
        pa.table({"license": identifiers, "text": texts})
    ).coalesce(1)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(license, text)`` from a directory of text files, each named after its licence."""
    license_name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(license_name.alias("license"), F.col("value").alias("text"))


def _join_catalogue(docs: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Left-join each document's digests to the catalogue to add ``license`` and ``length``."""
    lengths_by_prefix = defaultdict(list)
    for prefix, length in entries_df.select("opening", "length").distinct().collect():
        lengths_by_prefix[bytes(prefix)].append(length)
    digests = map_text_batches(
        partial(_candidate_digests, lengths=dict(lengths_by_prefix)), "array<string>"
    ).alias("digests")
    candidates_df = docs.select("doc_id", digests).select(
        "doc_id",
        F.col("digests")[0].alias("whole"),
        F.explode_outer("digests").alias("digest"),
    )
    return candidates_df.join(F.broadcast(entries_df.drop("opening")), "digest", "left")


def scan_licenses(
    docs: DataFrame, catalogue: DataFrame | None = None, block_entries: int = 200_000
) -> DataFrame:
    """Return ``(doc_id, digest, license, licenses, is_license_text)`` for each document.

    ``digest`` is the hash of the full canonical text, and ``is_license_text`` is true if it matches
    a catalogue entry. ``licenses`` is the sorted list of all detected licences. ``license`` is the
    longest match, with ties broken by name, or null if there is no match.

    Null text is treated as empty and has no licence. Rows with the same id (including null) and
    canonical text are deduplicated. ``catalogue`` has columns ``(license, text)``; entries with a
    null name or fewer than eight canonical bytes are ignored. It is broadcast in blocks of about
    ``block_entries`` entries, and the documents are scanned once per block.
    """
    if catalogue is None:
        catalogue = built_in_catalogue(docs.sparkSession)
    fingerprint = map_text_batches(
        _describe, "digest string, opening binary, length long"
    ).alias("form")
    entries_df = (
        catalogue.select("license", fingerprint).select("license", "form.*").dropna()
    )
    valid_entries = store(
        entries_df.filter(F.col("length") >= _PREFIX_BYTES).distinct()
    )
    num_blocks = valid_entries.count // block_entries + 1
    blocks = (
        valid_entries.rows.filter(F.pmod(F.hash("digest"), num_blocks) == block)
        for block in range(num_blocks)
    )
    joined_df = reduce(
        DataFrame.unionByName, (_join_catalogue(docs, block) for block in blocks)
    )
    sort_key = F.when(F.isnotnull("license"), F.struct(-F.col("length"), "license"))
    return joined_df.groupBy("doc_id", F.col("whole").alias("digest")).agg(
        F.min(sort_key)["license"].alias("license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.bool_or(F.expr("license IS NOT NULL AND digest = whole")).alias(
            "is_license_text"
        ),
    )
