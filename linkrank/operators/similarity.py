"""Page similarity based on shared link targets or personalized PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import hash_long, deterministic_uniform
from linkrank.model import DAMPING, check_damping
from linkrank.operators.graph import (
    PageId,
    is_page,
    page_links,
    union_all,
    usable_links,
)
from linkrank.plans.fanout import Fanout, cached, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.settings import (
    disable_adaptive_execution,
    allow_colocated_joins,
    choose_num_partitions,
    override_shuffle_partitions,
)
from linkrank.plans.skew import (
    RunningAggregate,
    find_hot_keys,
    skew_join,
    tiled_join,
    with_running_aggregates,
    with_tiebreak,
)

_SLACK = 1e-9


def _distinct_sets(links: DataFrame, min_targets: int) -> DataFrame:
    """Return ``(id, set_id, size)``; ``set_id`` is the lowest page id with the same target set."""
    set_keys = ["size", "digest_0", "digest_1"]
    digests = [
        F.bit_xor(hash_long("dst", seed)).alias(f"digest_{seed}") for seed in range(2)
    ]
    pages = links.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("size"), *digests
    )
    pages = store(pages.filter(F.col("size") >= min_targets))
    sets = pages.rows.groupBy(*set_keys).agg(F.min("id").alias("set_id"))
    return skew_join(pages.rows, sets, set_keys, at_most=pages.count).select(
        "id", "set_id", "size"
    )


def _candidate_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Return the set pairs that pass the prefix filter, with the smaller set first.

    With targets ordered by ascending frequency, two sets that overlap enough must share a target in
    their prefixes. Frequent targets sort last and so generate no candidates.
    """
    size = F.col("size")
    suffix_size = F.col("size") - F.col("index")

    def select_prefixes(side: str, min_overlap: float) -> DataFrame:
        prefix_tokens = tokens.filter(suffix_size >= size * min_overlap - _SLACK)
        return prefix_tokens.select("dst", "set_id", size, suffix_size).toDF(
            "dst", f"set_{side}", f"size_{side}", f"rest_{side}"
        )

    joined = tiled_join(
        select_prefixes("a", 2 * threshold / (1 + threshold)),
        select_prefixes("b", threshold),
        "dst",
    )
    required_overlap = (F.col("size_a") + F.col("size_b")) * (
        threshold / (1 + threshold)
    ) - _SLACK
    is_ordered = F.struct("size_a", "set_a") < F.struct("size_b", "set_b")
    candidates = joined.filter(
        is_ordered & (F.least("rest_a", "rest_b") >= required_overlap)
    )
    return candidates.select("set_a", "size_a", "set_b", "size_b").distinct()


def _similar_sets(
    links: MaterializedTable, members: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(set_a, set_b, similarity)`` for pairs of distinct sets that meet the threshold."""
    sets = members.filter(F.col("id") == F.col("set_id")).withColumnRenamed("id", "src")
    tokens = store(skew_join(links.rows, sets, "src", at_most=links.count).drop("src"))
    token_counts = skew_join(
        tokens.rows, tokens.rows.groupBy("dst").count(), "dst", at_most=tokens.count
    )
    ordered = with_running_aggregates(
        store(token_counts).rows,
        ["set_id"],
        ["count", "dst"],
        index=RunningAggregate.count(),
    )
    candidates = store(_candidate_pairs(store(ordered).rows, threshold))

    targets = tokens.rows.select("set_id", "dst")
    join_keys = ["set_b", "dst"]
    probes = tiled_join(candidates.rows, targets.toDF("set_a", "dst"), "set_a")
    shared = skew_join(
        probes, targets.toDF(*join_keys), join_keys, at_most=candidates.count
    )
    similarity = F.count("*") / (F.col("size_a") + F.col("size_b") - F.count("*"))
    scored = shared.groupBy(*candidates.rows.columns).agg(
        similarity.alias("similarity")
    )
    return scored.filter(F.col("similarity") >= threshold).select(
        "set_a", "set_b", "similarity"
    )


def _expand_to_page_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of target sets into pairs of their member pages."""
    pages = members.select("set_id", "id")
    left_expanded = tiled_join(set_pairs, pages.toDF("set_a", "id_a"), "set_a")
    pairs = tiled_join(left_expanded, pages.toDF("set_b", "id_b"), "set_b")
    is_canonical_pair = (F.col("set_a") != F.col("set_b")) | (
        F.col("id_a") < F.col("id_b")
    )
    ordered_ids = [
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
    ]
    return pairs.filter(is_canonical_pair).select(*ordered_ids, "similarity")


def mirror_groups(
    edges: DataFrame, min_targets: int = 5, sentinel: PageId | None = None
) -> DataFrame:
    """Return ``(id, group_id, group_size, targets)`` for pages with identical target sets.

    Unlike a list of pairs, the output grows linearly with group size.
    """
    # Deduplicate after the shuffle, where each task holds a bounded number of links.
    partitions = choose_num_partitions(edges.sparkSession, edges.count())
    links = page_links(edges, sentinel).repartition(partitions, "src", "dst").distinct()
    with (
        override_shuffle_partitions(edges.sparkSession, partitions),
        disable_adaptive_execution(edges.sparkSession),
    ):
        members = store(_distinct_sets(links, min_targets))
    groups = members.rows.groupBy("set_id").count().filter(F.col("count") > 1)
    mirrors = skew_join(members.rows, groups, "set_id", at_most=members.count)
    return mirrors.select("id", "set_id", "count", "size").toDF(
        "id", "group_id", "group_size", "targets"
    )


def similar_link_lists(
    edges: DataFrame,
    threshold: float = 0.8,
    min_targets: int = 5,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for pages whose targets meet the Jaccard ``threshold``.

    Identical target sets are deduplicated for the search and expanded into page pairs only in the
    output. If such groups are large, :func:`mirror_groups` represents them in far fewer rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    links = store(page_links(edges, sentinel).distinct())
    members = store(_distinct_sets(links.rows, min_targets)).rows
    duplicate_sets = (
        members.filter(F.col("id") != F.col("set_id")).select("set_id").distinct()
    )
    exact_matches = duplicate_sets.select("set_id", "set_id", F.lit(1.0))
    set_pairs = store(
        _similar_sets(links, members, threshold).union(exact_matches)
    ).rows
    return _expand_to_page_pairs(set_pairs, members)


def _numbered_links(
    links: DataFrame, sentinel: PageId | None, at_most: int
) -> MaterializedTable:
    """Return ``(src, slot, id)``: each link's source, index within that source, and target."""
    hot_keys = find_hot_keys(links, ["src"], at_most)
    regular = links if hot_keys is None else hot_keys.without(links)
    numbered = with_running_aggregates(
        regular, ["src"], ["dst"], at_most=0, slot=RunningAggregate.count()
    )
    if hot_keys is not None:
        skewed = with_tiebreak(hot_keys.only(links))
        skewed = with_running_aggregates(
            skewed, ["src"], ["dst", "tiebreak"], slot=RunningAggregate.count()
        )
        numbered = numbered.unionByName(skewed.drop("tiebreak"))
    return store(
        numbered.filter(is_page("dst", sentinel)).withColumnRenamed("dst", "id")
    )


def _choose_links(
    visits: DataFrame, step: int, alpha: float, sample_mass: float
) -> DataFrame:
    """Return ``(origin, src, slot, mass)`` for the out-links chosen to propagate the damped mass."""

    def draw_uniform(salt: str) -> Column:
        return deterministic_uniform(F.lit(f"{salt}/{step}"), "origin", "id")

    degree = F.col("degree")
    damped_mass = alpha * F.col("mass")
    num_parts = F.col("parts")
    is_exact = damped_mass >= sample_mass * degree
    num_samples = F.floor(damped_mass / sample_mass + draw_uniform("grains"))
    split = visits.filter(degree > 0).withColumn(
        "parts", F.when(is_exact, degree).otherwise(num_samples)
    )
    exploded = split.filter(num_parts > 0).withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    return exploded.select(
        "origin",
        F.col("id").alias("src"),
        F.floor((F.col("part") + draw_uniform("offset")) * degree / num_parts).alias(
            "slot"
        ),
        F.when(is_exact, damped_mass / degree).otherwise(sample_mass).alias("mass"),
    )


def _sum_masses(visits: DataFrame) -> DataFrame:
    return visits.groupBy("origin", "id").agg(F.sum("mass").alias("mass"))


def _partition_visits(
    visits: MaterializedTable, degrees: DataFrame, partitions: int
) -> list[MaterializedTable]:
    """Return ``(id, origin, mass, degree)`` tables: regular visits, then any visits to hot pages.

    Regular visits are partitioned by page. A hot page receives too many walks for one task, so its
    visits are spread across partitions.
    """
    hot_keys = find_hot_keys(visits.rows, ["id"], visits.count)
    regular = visits.rows if hot_keys is None else hot_keys.without(visits.rows)
    # Sort by page first to improve shuffle compression.
    regular = _sum_masses(
        regular.sortWithinPartitions("id", "mass").repartition(partitions, "id")
    )
    regular = checkpoint(regular.join(degrees.hint("shuffle_hash"), "id", "left"))
    if hot_keys is None:
        return [regular]
    skewed = _sum_masses(hot_keys.only(visits.rows)).join(
        F.broadcast(hot_keys.only(degrees)), "id", "left"
    )
    return [regular, checkpoint(skewed)]


def _follow_links(
    out_links: Fanout, regular: DataFrame, skewed: DataFrame | None = None
) -> MaterializedTable:
    """Return ``(origin, id, mass)`` at the targets of the chosen links.

    Most links are colocated with their source page.
    """
    join_keys = ["src", "slot"]
    joined_dfs = [out_links.links.join(regular.hint("shuffle_hash"), join_keys)]
    if out_links.hot is not None:
        repartitioned = (
            out_links.hot.only(regular).repartition(*join_keys).hint("shuffle_hash")
        )
        joined_dfs.append(out_links.hot_links.join(repartitioned, join_keys))
    if skewed is not None:
        sources = F.broadcast(skewed.select("src").distinct())
        joined_dfs.append(
            skew_join(
                skewed, out_links.all_links.join(sources, "src", "left_semi"), join_keys
            )
        )
    return checkpoint(union_all(joined_dfs).select("origin", "id", "mass"))


def _scores(
    regular: DataFrame, skewed: list[DataFrame], min_score: float
) -> MaterializedTable:
    """Return ``(origin, id, score)`` for pages, other than the origin, scoring at least ``min_score``.

    A page's score is its fraction of the origin's total visit mass.
    """
    totals = (
        union_all([regular, *skewed])
        .groupBy("origin")
        .agg(F.sum("mass").alias("total"))
    )
    # Materialize the totals so Spark knows their size and can broadcast them if they are small.
    totals = store(totals)
    # Every total is at least 1, so a page with mass below min_score cannot qualify.
    pages = _sum_masses(regular)
    has_min_mass = F.col("mass") >= min_score
    if skewed:
        hot_pages = (
            union_all(skewed).select("id", F.lit(True).alias("apart")).distinct()
        )
        candidates = pages.join(F.broadcast(hot_pages), "id", "left").filter(
            has_min_mass | F.col("apart")
        )
        pages = _sum_masses(union_all([candidates, *skewed]))
    joined = pages.filter(has_min_mass & (F.col("id") != F.col("origin"))).join(
        totals.rows, "origin"
    )
    scores = joined.select(
        "origin", "id", (F.col("mass") / F.col("total")).alias("score")
    )
    related = store(scores.filter(F.col("score") >= min_score))
    totals.release()
    return related


def related_pages(
    edges: DataFrame,
    origins: DataFrame,
    min_score: float = 0.05,
    alpha: float = DAMPING,
    num_samples: int = 400,
    tail: float = 0.01,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Estimate each origin's personalized PageRank of other pages as ``(origin, id, score)``.

    Each origin starts with unit mass, which is split exactly across out-links while each gets at
    least ``1 / num_samples``. Smaller masses move in units of that size along randomly sampled
    links, which is unbiased. This limits an origin to about ``num_samples`` rows, regardless of
    out-degrees. A walk would restart at a dangling page, so scores are normalized by total visits.

    The walks stop once at most the fraction ``tail`` of the visits remains. That residual is
    assigned to the walks' current pages, which changes no score by more than ``tail``. Visits are
    colocated with their page's links, so each step shuffles them once and summing them needs no
    further shuffle.
    """
    check_damping(alpha)
    if alpha == 1 or not 0 < tail < 1:
        raise ValueError(
            "walks only end if alpha is below 1 and tail lies between 0 and 1"
        )
    spark = edges.sparkSession
    links = usable_links(edges, sentinel).select("src", "dst")
    out_degrees = store(
        links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree")),
        links=F.zeroifnull(F.sum("degree")),
        most=F.zeroifnull(F.max("degree")),
    )
    seeds = origins.select("id").distinct().join(out_degrees.rows, "id")
    frontier = store(
        seeds.select(F.col("id").alias("origin"), "id", F.lit(1.0).alias("mass"))
    )
    partitions = choose_num_partitions(
        spark, out_degrees.measures["links"] + num_samples * frontier.count
    )
    with override_shuffle_partitions(spark, partitions):
        numbered = _numbered_links(links, sentinel, out_degrees.measures["most"])
    with (
        fanout(numbered.rows, partitions, out_degrees.measures["most"]) as out_links,
        cached(out_degrees.rows, partitions, "id") as cached_degrees,
        allow_colocated_joins(spark),
    ):
        steps: list[list[MaterializedTable]] = []
        while True:
            steps.append(_partition_visits(frontier, cached_degrees, partitions))
            frontier.release()
            if alpha ** len(steps) <= tail or not frontier.count:
                break
            chosen = [
                _choose_links(table.rows, len(steps), alpha, 1 / num_samples)
                for table in steps[-1]
            ]
            frontier = _follow_links(out_links, *chosen)

        residual = F.when(F.col("degree") > 0, alpha / (1 - alpha)).otherwise(
            0
        ) * F.col("mass")
        visits = [[table.rows for table in step] for step in steps]
        visits[-1] = [
            df.withColumn("mass", F.col("mass") + residual) for df in visits[-1]
        ]
        skewed = [df for step in visits for df in step[1:]]
        related = _scores(union_all(step[0] for step in visits), skewed, min_score)
    for materialized in (
        out_degrees,
        numbered,
        *(table for step in steps for table in step),
    ):
        materialized.release()
    return related.rows
