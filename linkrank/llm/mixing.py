"""Mix sources to target weights using balanced sampling (the cube method).

For a source with sampling rate ``r``, every document gets ``floor(r)`` copies, plus one more with
probability ``r - floor(r)``. Independent sampling would miss the target due to variance. Instead,
the *flight phase* randomly moves these inclusion probabilities towards 0 and 1 while preserving
the source's expected word and document counts. Long documents are decided first, and the
*landing phase* rounds the few short ones that remain.

Large sources are split into blocks that run the flight phase in parallel. Each block carries its
longest documents, which are the hardest to balance, over to the next round. This repeats until a
single block remains for the landing phase.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from linkrank.llm.text import (
    map_text_batches,
    row_key,
    split_on_whitespace,
    unused_column_name,
)
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import RunningAggregate, skew_join, with_running_aggregates

Weights = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``weight`` column to a DataFrame with one row per ``source``."""

_MAX_LANDING_UNITS = 12
_ROUNDING_TOLERANCE = 1e-9


def _validate_weight(weight: float) -> float:
    if not 0 <= weight < np.inf:
        raise ValueError(f"a weight must be finite and not negative, got {weight}")
    return float(weight)


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted and null sources get ``default``."""
    entries = [
        item
        for name, weight in weights.items()
        for item in (name, _validate_weight(weight))
    ]
    weight_map = F.create_map(*map(F.lit, entries)).cast("map<string, double>")
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(_validate_weight(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*cycle: float) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    weight = F.lit([_validate_weight(weight) for weight in cycle])[
        F.col("place") % len(cycle)
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources, [], [F.asc_nulls_last("source")], place=RunningAggregate.count()
        )
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _flight_direction(
    variances: np.ndarray, word_counts: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Return a direction that raises the first movable unit's probability and preserves both totals.

    The compensating changes to the other units are weighted by ``variances``.
    """
    weighted_docs = variances * doc_counts
    docs_sq_norm = weighted_docs @ doc_counts
    centered_words = word_counts - doc_counts * (
        weighted_docs @ word_counts / docs_sq_norm
    )
    words_sq_norm = variances @ centered_words**2
    for unit in itertools.count():
        residual = doc_counts * (-weighted_docs[unit] / docs_sq_norm)
        if words_sq_norm > _ROUNDING_TOLERANCE:
            residual -= centered_words * (
                variances[unit] * centered_words[unit] / words_sq_norm
            )
        residual[unit] += 1
        if residual[unit] > _ROUNDING_TOLERANCE:
            return variances * residual


def _run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> None:
    """Round ``probs`` to 0 or 1 in place until at most ``max_undecided`` remain fractional.

    Preserves ``probs @ totals`` and the expected value of every probability. Each step moves
    forward or backward along a direction orthogonal to both columns of ``totals`` until some
    probability reaches 0 or 1. Earlier units move first, so the last ones tend to stay undecided.
    """
    undecided = np.flatnonzero(probs % 1)
    current, (word_counts, doc_counts) = probs[undecided], totals[undecided].T
    while len(undecided) > max_undecided:
        complement = 1 - current
        direction = _flight_direction(current * complement, word_counts, doc_counts)
        to_one = direction / complement
        to_zero = direction / current
        forward = 1 / max(to_one.max(), -to_zero.min())
        backward = 1 / max(to_zero.max(), -to_one.min())
        current += direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        active = np.abs(current - 0.5) < 0.5 - _ROUNDING_TOLERANCE
        probs[undecided[~active]] = current[~active] > 0.5
        undecided = undecided[active]
        current = current[active]
        word_counts = word_counts[active]
        doc_counts = doc_counts[active]
    probs[undecided] = current


def _run_landing_phase(probs: np.ndarray, totals: np.ndarray) -> None:
    """Round the remaining probabilities in place by exhaustive search.

    Minimizes the combined error in word and document counts, with words weighted more heavily.
    """
    undecided = np.flatnonzero(probs % 1)
    if len(undecided):
        roundings = (
            np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        word_errors, doc_errors = ((roundings - probs[undecided]) @ totals[undecided]).T
        median_words = max(np.median(totals[undecided, 0]), 1)
        probs[undecided] = roundings[
            np.argmin(np.hypot(word_errors / median_words, doc_errors / 4))
        ]


def _balance_block(block: pa.Table, max_carryover: int, seed: int) -> pa.Table:
    is_final = block["blocks"][0].as_py() == 1
    block = block.sort_by(
        [("size", "descending" if is_final else "ascending"), ("key", "ascending")]
    )
    row_counts = block["rows"].to_numpy()
    probs = block["chance"].to_numpy().copy()
    totals = np.column_stack(
        [row_counts * block["size"].to_numpy(), row_counts]
    ).astype(float)
    block_hash = xxh3_64_intdigest(" ".join(block["key"].to_pylist()).encode())
    rng = np.random.default_rng([seed, block_hash])
    _run_flight_phase(
        probs, totals, _MAX_LANDING_UNITS if is_final else max_carryover, rng
    )
    if is_final:
        _run_landing_phase(probs, totals)
    return block.set_column(block.column_names.index("chance"), "chance", [probs])


def _balanced_sample(units: DataFrame, block_units: int, seed: int) -> DataFrame:
    """Round every inclusion probability (``chance``) to 0 or 1 using the cube method.

    The ``units`` column is an upper bound on the number of undecided units in the row's source.
    """
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided_dfs = []
    max_carryover = block_units // 8

    def balance(block: pa.Table) -> pa.Table:
        return _balance_block(block, max_carryover, seed)

    for level in itertools.count():
        blocked = units.withColumn(
            "blocks", F.ceil(F.col("units") / block_units)
        ).withColumn(
            "block", F.pmod(F.xxhash64("key", F.lit(seed), F.lit(level)), "blocks")
        )
        by_block = blocked.groupBy("stratum", "block")
        balanced = store(
            by_block.applyInArrow(balance, blocked.schema), open=F.count_if(~is_decided)
        )
        decided_dfs.append(balanced.rows.filter(is_decided))
        if not balanced.measures["open"]:
            break
        units = balanced.rows.filter(~is_decided).withColumn(
            "units", F.col("blocks") * max_carryover
        )
    return reduce(DataFrame.unionByName, decided_dfs)


def _build_sampling_units(docs: DataFrame) -> MaterializedTable:
    """Return each distinct document with its word count (``size``) and row count (``rows``)."""
    source = F.col("source").cast("string")
    doc_sizes = docs.select(
        "doc_id",
        source.alias("source"),
        F.to_json(F.array(source)).alias("stratum"),
        row_key("source", "text").alias("key"),
        map_text_batches(
            lambda texts: pa.array(split_on_whitespace(texts)[1]), "long"
        ).alias("size"),
    )
    return store(doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")))


def _plan_unit_copies(
    docs: DataFrame,
    weights: Weights,
    scale: float,
    max_repeats: int,
    seed: int,
    block_units: int,
) -> DataFrame:
    if not (
        0 <= scale < np.inf
        and max_repeats >= 1
        and block_units >= 4 * _MAX_LANDING_UNITS
    ):
        raise ValueError(
            f"need scale >= 0, max_repeats >= 1, block_units >= {4 * _MAX_LANDING_UNITS}"
        )
    units = _build_sampling_units(docs)
    sources = store(
        units.rows.groupBy("source", "stratum").agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.count("*").alias("units"),
        ),
        words=F.zeroifnull(F.sum("source_size")),
    )
    weighted = store(weights(sources.rows)).rows.drop("source")
    targets = _with_targets(weighted, scale * sources.measures["words"], max_repeats)
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    unit_rates = skew_join(
        units.rows, targets, "stratum", at_most=units.count
    ).withColumns({"certain": F.floor(rate), "chance": rate - F.floor(rate)})
    sampled = _balanced_sample(unit_rates, block_units, seed)
    units.release()
    return sampled.withColumn(
        "copies", (F.col("certain") + F.col("chance")).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_units: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every input row.

    Sizes are word counts, and null text has size 0. A budget of ``scale`` times the total word
    count is allocated to the sources by weight, with null treated as its own source. Each
    ``target`` is capped at ``max_repeats`` times the source's size. ``copies`` is the number of
    times a row is sampled, and ``taken`` is the resulting word count. Each source meets its target
    up to the rounding error of at most 12 documents. Sources with no words contribute no copies.

    Duplicate rows (same id, source and text) are all counted and get the same number of copies.
    The result is deterministic for the given rows and ``seed``, regardless of row order or
    partitioning. Each task holds about ``block_units`` documents at a time.
    """
    units = _plan_unit_copies(docs, weights, scale, max_repeats, seed, block_units)
    # Explode in two steps to avoid building one huge array for a heavily duplicated row.
    starts = F.explode(F.sequence(F.lit(1), F.col("rows"), F.lit(block_units)))
    repeats = F.explode(
        F.sequence("start", F.least(F.col("start") + block_units - 1, "rows"))
    )
    exploded = units.withColumn("start", starts).withColumn("repeat", repeats)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_units: int = 1024,
) -> DataFrame:
    """Resample ``docs``, emitting as many copies of each row as :func:`plan_mix` assigns."""
    key_col = unused_column_name(docs)
    copies_col = f"{key_col}_copies"
    units = _plan_unit_copies(docs, weights, scale, max_repeats, seed, block_units)
    copy_counts = store(
        units.select("key", "copies", "rows"), most=F.zeroifnull(F.max("rows"))
    )
    keyed = docs.withColumn(key_col, row_key("source", "text"))
    plan = copy_counts.rows.drop("rows").toDF(key_col, copies_col)
    joined = skew_join(keyed, plan, key_col, at_most=copy_counts.measures["most"])
    repeated = joined.withColumn(
        key_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    )
    return repeated.drop(key_col, copies_col)
