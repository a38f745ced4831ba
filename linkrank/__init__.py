"""Link analysis on Spark: PageRank and the jobs that prepare, run, validate and explain it.

The core operators are re-exported here; the rest are in the subpackages.
"""

from linkrank.model import DAMPING, SENTINEL
from linkrank.operators.adjacency import adjacency_to_edges, edges_to_adjacency
from linkrank.operators.pagerank import (
    estimate_ranks,
    mass_trace,
    pagerank,
    pagerank_adjacency,
    pagerank_step,
    rank_graph,
    rank_history,
    rank_until_converged,
    run_summary,
)
from linkrank.operators.steps import (
    apply_damping,
    attach_links,
    dangling_mass,
    edge_shares,
    fill_unlinked,
    redistribute_dangling,
    scatter_shares,
    split_dangling,
    sum_inflow,
    total_rank,
    uniform_ranks,
    update_ranks,
    with_sentinel,
)
from linkrank.operators.walks import Walk, run_walks
from linkrank.sources.adjacency_text import (
    order_by_page,
    read_adjacency,
    write_adjacency,
)
from linkrank.sources.chains import chain_adjacency, chain_edges
from linkrank.sources.rank_text import read_rank_tuples, write_rank_tuples

__all__ = [
    "DAMPING",
    "SENTINEL",
    "Walk",
    "adjacency_to_edges",
    "apply_damping",
    "attach_links",
    "chain_adjacency",
    "chain_edges",
    "dangling_mass",
    "edge_shares",
    "edges_to_adjacency",
    "estimate_ranks",
    "fill_unlinked",
    "mass_trace",
    "order_by_page",
    "pagerank",
    "pagerank_adjacency",
    "pagerank_step",
    "rank_graph",
    "rank_history",
    "rank_until_converged",
    "read_adjacency",
    "read_rank_tuples",
    "redistribute_dangling",
    "run_summary",
    "run_walks",
    "scatter_shares",
    "split_dangling",
    "sum_inflow",
    "total_rank",
    "uniform_ranks",
    "update_ranks",
    "with_sentinel",
    "write_adjacency",
    "write_rank_tuples",
]
