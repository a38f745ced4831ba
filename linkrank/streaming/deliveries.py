"""Deduplicate the link change stream, including redelivered and late-arriving changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from linkrank.functions.time import period_start
from linkrank.operators.changes import rejected_changes, valid_changes
from linkrank.plans.lineage import store
from linkrank.streaming.feed import BatchHandler, Feed


def process_deduplicated_changes(ctx: Feed, handler: BatchHandler) -> None:
    """Run the stream, passing each batch's valid, previously unseen changes to ``handler``.

    No watermark can bound the set of seen IDs, so they are stored in a table instead of streaming
    state. Duplicates share an event time, so each batch only looks up the hours it contains.
    """
    seen_ids = ctx.table("seen", ["change_id"], ["hour"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_ids.includes(batch_id):
            return
        batch_df = batch_df.withColumn(
            "hour", period_start("changed_at", timedelta(hours=1))
        )
        new_events = valid_changes(batch_df)
        if seen_ids.exists():
            new_events = new_events.join(
                seen_ids.read_matching(batch_df), "change_id", "left_anti"
            )
        new_events = store(new_events).rows
        handler(new_events.drop("hour"), batch_id)
        # Commit the IDs last so that a replayed batch treats the same changes as new.
        seen_ids.upsert(new_events.select("change_id", "hour"), batch_id)

    ctx.run(ctx.rows("edge_changes"), process_batch, rejected_changes)
