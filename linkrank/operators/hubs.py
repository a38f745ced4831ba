"""Hub and authority scores (Kleinberg's HITS)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import ratio, non_inlined_literal
from linkrank.model import ITERATIONS
from linkrank.operators.graph import (
    PageId,
    both_directions,
    page_ids,
    reversed_links,
    simple_links,
)
from linkrank.plans.fanout import Fanout, fanout
from linkrank.plans.lineage import MaterializedTable, checkpoint, store
from linkrank.plans.locality import (
    HOME,
    SiteFanout,
    placed_by_site,
    site_fanout,
    should_partition_by_site,
)
from linkrank.plans.settings import choose_num_partitions

Links = Fanout | SiteFanout


def _propagate_scores(links: Links, scores: DataFrame) -> DataFrame:
    return links.total(scores, {"score": F.col("score")})


@contextmanager
def _prepare_links(
    links: MaterializedTable, vertices: DataFrame | None
) -> Iterator[tuple[Links, Links, DataFrame]]:
    """Yield the forward links, the reversed links, and each target's in-degree as its ``score``."""
    num_partitions = choose_num_partitions(links.rows.sparkSession, links.count)
    if should_partition_by_site(vertices, links.count):
        links_by_page = both_directions(links.rows).groupBy(F.col("src").alias("id"))
        out_degrees = links_by_page.agg(F.count_if("forward").alias("_links"))
        with (
            placed_by_site(links.rows, out_degrees, vertices, num_partitions) as (
                site_links,
                pages,
            ),
            site_fanout(site_links, num_partitions) as forward,
            site_fanout(site_links, num_partitions, backwards=True) as backward,
        ):
            yield forward, backward, _propagate_scores(
                forward, pages.withColumn("score", F.lit(1.0))
            )
    else:
        in_degree = F.count("*").cast("double").alias("score")
        with (
            fanout(links.rows, num_partitions, links.count) as forward,
            fanout(reversed_links(links.rows), num_partitions, links.count) as backward,
        ):
            yield forward, backward, links.rows.groupBy(F.col("dst").alias("id")).agg(
                in_degree
            )


def _checkpoint_scores(scores: DataFrame) -> MaterializedTable:
    return checkpoint(scores, total=F.sum("score"))


def _normalize_scores(
    scores: MaterializedTable, output_col: str = "score"
) -> DataFrame:
    total = non_inlined_literal(scores.measures["total"] or 0.0, "id")
    return scores.rows.withColumn("score", ratio("score", total)).withColumnRenamed(
        "score", output_col
    )


def hubs_and_authorities(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    sentinel: PageId | None = None,
) -> DataFrame:
    """Return HITS scores as ``(id, hub, authority)``, with each score column summing to 1.

    Duplicate links and self-links are ignored. Each iteration sums hub scores over the forward
    links to get authorities, then authorities over the reversed links to get hubs. If the graph is
    large and ``vertices`` has a ``site`` column, the links are cached partitioned by site.
    Otherwise they are cached once per direction.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    links = store(simple_links(edges, sentinel))
    with _prepare_links(links, vertices) as (forward, backward, in_degrees):
        authorities = _checkpoint_scores(in_degrees)
        for _ in range(iterations - 1):
            prev_authorities = authorities
            hubs = checkpoint(
                _propagate_scores(backward, _normalize_scores(prev_authorities))
            )
            authorities = _checkpoint_scores(_propagate_scores(forward, hubs.rows))
            prev_authorities.release()
            hubs.release()
        hubs = _checkpoint_scores(
            _propagate_scores(backward, _normalize_scores(authorities))
        )
    links.release()
    pages = page_ids(edges, vertices, sentinel).join(
        _normalize_scores(hubs, "hub").drop(HOME), "id", "left"
    )
    scored = pages.join(
        _normalize_scores(authorities, "authority").drop(HOME), "id", "left"
    )
    return scored.fillna(0.0, ["hub", "authority"])
