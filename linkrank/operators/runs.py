"""Comparisons between the saved results of ranking runs, given as ``(run_no, id, rank)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numbers import or_zero
from linkrank.model import SENTINEL
from linkrank.plans.lineage import store
from linkrank.plans.skew import RunningAggregate, skew_join, with_running_aggregates

_GRID_BITS = 9


def latest_ranks(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate to the last valid rank per run and page; ``copies`` counts the valid lines."""
    pages = parsed_lines.filter(F.col("valid") & (F.col("id") != SENTINEL))
    return pages.groupBy("run_no", "id").agg(
        F.max_by("rank", "line_id").alias("rank"), F.count("*").alias("copies")
    )


def compare_runs(ranks: DataFrame) -> DataFrame:
    """Count the common, added, dropped and changed pages between each pair of consecutive runs."""
    page_window = Window.partitionBy("id").orderBy("run_no")
    rank, prev_rank = F.col("rank"), F.col("earlier")
    lag_cols = {
        "previous_run_no": F.lag("run_no").over(page_window),
        "earlier": F.lag(rank).over(page_window),
    }
    overlaps = store(
        ranks.withColumns(lag_cols)
        .groupBy("run_no", "previous_run_no")
        .agg(
            F.count("*").alias("common"),
            F.count_if(rank != prev_rank).alias("changed"),
            F.sum(F.abs(rank - prev_rank)).alias("total"),
            F.max(F.abs(rank - prev_rank)).alias("largest"),
        )
    ).rows
    run_sizes = overlaps.groupBy("run_no").agg(F.sum("common").alias("pages"))
    consecutive_runs = (
        with_running_aggregates(
            run_sizes,
            [],
            ["run_no"],
            before=RunningAggregate.max(F.struct("run_no", "pages")),
        )
        .filter(F.col("before").isNotNull())
        .withColumn("previous_run_no", F.col("before.run_no"))
    )
    common = F.zeroifnull("common")
    return consecutive_runs.join(
        overlaps, ["run_no", "previous_run_no"], "left"
    ).select(
        "run_no",
        "previous_run_no",
        common.alias("common_pages"),
        (F.col("pages") - common).alias("added_pages"),
        (F.col("before.pages") - common).alias("dropped_pages"),
        F.zeroifnull("changed").alias("changed_pages"),
        or_zero("total").alias("total_change"),
        or_zero("largest").alias("max_change"),
    )


def _with_quantile_bucket(
    df: DataFrame, output_col: str, value: Column, splits: Column
) -> DataFrame:
    """Add the value's bucket index by binary search over the sorted ``splits``.

    Each split point has its own bucket, separate from the intervals on either side.
    """
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for bit in reversed(range(_GRID_BITS)):
        next_index = index + 2**bit
        df = df.withColumn(
            output_col,
            F.when(splits[next_index - 1] < value, next_index).otherwise(index),
        )
    return df.withColumn(
        output_col, 2 * index + F.get(splits, index).eqNullSafe(value).cast("int")
    )


def _net_concordance(cell_counts: DataFrame, run_cols: list[str]) -> DataFrame:
    """Return ``common_pages`` and the concordant minus discordant pair count for each pair of runs.

    As in a merge sort, two buckets of the first run are compared at the highest bit in which they
    differ. No window partition holds more rows than there are buckets.
    """
    by_bit = cell_counts.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_GRID_BITS)))
    )
    is_high = F.bit_get("band_a", "bit")
    count = F.col("count")
    prefix = F.expr("shiftright(band_a, bit + 1)").alias("prefix")
    bit_counts = by_bit.groupBy(*run_cols, "bit", prefix, "band_b").agg(
        F.sum(count * (1 - is_high)).alias("low"), F.sum(count * is_high).alias("high")
    )
    prefix_window = Window.partitionBy(*run_cols, "bit", "prefix")
    running_low = F.sum("low").over(prefix_window.orderBy("band_b"))
    below = running_low - F.col("low")
    above = F.sum("low").over(prefix_window) - running_low
    scored = bit_counts.withColumn(
        "balance", F.col("high").cast("double") * (below - above)
    )
    page_count = F.sum(F.when(F.col("bit") == 0, F.col("low") + F.col("high")))
    return scored.groupBy(*run_cols).agg(
        page_count.alias("common_pages"), F.sum("balance").alias("balance")
    )


def approx_kendall_tau(ranks: DataFrame) -> DataFrame:
    """Approximate Kendall's tau-a over the common pages of each pair of runs, to within 0.005.

    Page pairs are never materialized. Each run's ranks are split into 512 quantile buckets, pages
    are counted per cell of the resulting contingency table, and pairs are counted between cells.
    Only unequal ranks within one bucket go uncounted; a rank shared by many pages gets its own
    bucket.
    """
    run_cols = ["run_a", "run_b"]
    ranks_a = ranks.select(
        "id", F.col("run_no").alias("run_a"), F.col("rank").alias("a")
    )
    ranks_b = ranks.select(
        "id", F.col("run_no").alias("run_b"), F.col("rank").alias("b")
    )
    common = store(
        ranks_a.join(ranks_b, "id").filter(F.col("run_a") < F.col("run_b")).drop("id")
    )
    num_buckets = 2**_GRID_BITS
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    splits = common.rows.groupBy(*run_cols).agg(
        *[
            F.percentile_approx(side, quantiles, 20 * num_buckets).alias(f"cuts_{side}")
            for side in "ab"
        ]
    )
    bucketed = skew_join(
        common.rows, store(splits).rows, run_cols, at_most=common.count
    )
    for side in "ab":
        bucketed = _with_quantile_bucket(
            bucketed, f"band_{side}", F.col(side), F.col(f"cuts_{side}")
        )
    cell_counts = bucketed.groupBy(*run_cols, "band_a", "band_b").count()
    page_count = F.col("common_pages")
    tau = (2 * F.col("balance") / page_count / (page_count - 1)).alias("agreement")
    return (
        _net_concordance(cell_counts, run_cols)
        .filter(page_count >= 2)
        .select(*run_cols, page_count, tau)
    )
