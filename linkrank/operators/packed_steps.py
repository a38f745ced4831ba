"""Per-partition logic for one iteration of the ranking loop on a packed graph."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from linkrank.plans.arrays import PartitionArrays, Row
from linkrank.plans.packing import receiver, sender

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class WalkStep:
    """Parameters for one iteration of a walk that sends rank contributions.

    String fields are array names.

    Attributes:
        jumping: The rank mass distributed by teleportation, including dangling mass.
        followers: Maps each walk derived from this one to the fraction of this walk's rank
            change that is applied to it.
    """

    name: str
    weight: str | None
    out: str
    dangling: str
    jump: str
    alpha: float
    jumping: float
    followers: Mapping[str, float]


def _contributions(ranks: np.ndarray, out_weights: np.ndarray) -> np.ndarray:
    return np.divide(
        ranks, out_weights, out=np.zeros_like(ranks), where=out_weights != 0
    )


def send_shares(moves: Sequence[WalkStep], own: PartitionArrays) -> Iterator[Row]:
    """Yield a partition's outgoing rank contribution messages."""
    send = sender(own)
    for step in moves:
        yield from send(
            step.name, _contributions(own[step.name], own[step.out]), step.weight
        )


def next_ranks(
    moves: Sequence[WalkStep], prominent: float, own: PartitionArrays
) -> Iterator[Row]:
    """Yield a partition's page ids, updated ranks and metrics.

    Relative change is measured against the larger of the new rank and the ``prominent`` threshold.
    """
    ids = own.column("id")
    yield from own.keep("id", ids)
    receive = receiver(own, len(ids))
    for step in moves:
        old_ranks = own[step.name]
        dangling = own[step.dangling]
        inflow = receive(
            step.name, _contributions(old_ranks, own[step.out]), step.weight
        )
        new_ranks = step.jumping * own[step.jump] + step.alpha * inflow
        for name, factor in {step.name: None, **step.followers}.items():
            previous = old_ranks if factor is None else own[name]
            ranks = (
                new_ranks
                if factor is None
                else factor * new_ranks + (previous - factor * old_ranks)
            )
            change = np.abs(ranks - previous)
            metrics = {
                "total": ranks.sum(),
                "dangling": (ranks * dangling).sum(),
                "change": change.sum(),
                "relative": (change / np.maximum(ranks, prominent)).max(),
            }
            yield own.report(
                {f"{metric}_{name}": value for metric, value in metrics.items()}
            )
            yield from own.keep(name, ranks)
