"""Operators that turn crawled documents into training data for language models.

| Module | What it does |
|---|---|
| ``licenses`` | Detects known licences by the hash of their canonical text |
| ``language`` | Identifies the language of each text |
| ``toxicity`` | Scores texts with toxic and non-toxic Kneser-Ney models |
| ``language_model`` | Scores texts with an interpolated n-gram model of the corpus |
| ``simhash`` | Clusters near-duplicate texts |
| ``embedding_dedup`` | Clusters near-duplicate embeddings |
| ``decontamination`` | Finds exact and fuzzy matches of benchmark items in texts |
| ``mixing`` | Upsamples and downsamples sources to meet target weights |
| ``chat`` | Deduplicates logged conversation snapshots and renders them |
| ``token_output`` | Writes and reads bit-packed token ids |

Documents are DataFrames with ``doc_id`` and ``text``. Operators read only the columns listed in
their docstrings, and filters pass all columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that tasks need by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
