"""Brute-force reference implementations of the graph algorithms. The default sentinel ID is 0."""

from collections import Counter, defaultdict

import numpy as np


class Graph:
    def __init__(self, edges, vertices=(), sentinel=0):
        self.links = [
            (src, dst) for src, dst in edges if src != sentinel and dst is not None
        ]
        self.pages = sorted(
            {*vertices, *(page for link in self.links for page in link)} - {sentinel}
        )
        self.out_links = Counter(src for src, _ in self.links)
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.links:
            if dst != sentinel:
                self.targets[src].add(dst)
                self.sources[dst].add(src)
        self.neighbours = {
            page: (self.targets[page] | self.sources[page]) - {page}
            for page in self.pages
        }

    def step(self, ranks, alpha=0.85):
        inflow = dict.fromkeys(self.pages, 0.0)
        dangling = sum(
            ranks.get(page, 0.0) for page in self.pages if not self.out_links[page]
        )
        for src, dst in self.links:
            contribution = ranks.get(src, 0.0) / self.out_links[src]
            if dst in inflow:
                inflow[dst] += contribution
            else:
                dangling += contribution
        n = len(self.pages)
        return {
            page: (1 - alpha) / n + alpha * (inflow[page] + dangling / n)
            for page in inflow
        }

    def ranks(self, iterations, initial=None, alpha=0.85):
        ranks = (
            {page: 1 / len(self.pages) for page in self.pages}
            if initial is None
            else initial
        )
        for _ in range(iterations):
            ranks = self.step(ranks, alpha)
        return ranks

    def personal_ranks(self, alpha=0.85):
        """Return the personalized PageRank vector for each source page."""
        index = {page: i for i, page in enumerate(self.pages)}
        transition_matrix = np.zeros((len(index), len(index)))
        for src, dst in self.links:
            if dst in index:
                transition_matrix[index[src], index[dst]] += 1 / self.out_links[src]
        expected_visits = np.linalg.inv(np.eye(len(index)) - alpha * transition_matrix)
        return {
            source: dict(zip(self.pages, row / row.sum(), strict=True))
            for source, row in zip(self.pages, expected_visits, strict=True)
        }

    def _partition(self, get_component):
        components = {}
        for page in self.pages:
            if page not in components:
                component = frozenset(get_component(page))
                components.update(dict.fromkeys(component, component))
        return components

    def weak_components(self):
        return self._partition(lambda page: reach([page], self.neighbours))

    def strong_components(self):
        return self._partition(
            lambda page: reach([page], self.targets).keys()
            & reach([page], self.sources).keys()
        )

    def traps(self, ranks):
        components = self.strong_components()
        scc_edges = [(components[src], components.get(dst)) for src, dst in self.links]
        non_sinks = {source for source, target in scc_edges if source is not target}
        in_degrees = Counter(
            target for source, target in scc_edges if source is not target
        )
        return {
            min(trap): (
                len(trap),
                in_degrees[trap],
                sum(ranks.get(page, 0.0) for page in trap),
            )
            for trap in {source for source, _ in scc_edges} - non_sinks
        }

    def bow_tie(self):
        components = set(self.strong_components().values())
        core = min(components, key=lambda component: (-len(component), min(component)))
        regions = dict.fromkeys(self.pages, "apart")
        directions = {
            "attached": self.neighbours,
            "out": self.targets,
            "in": self.sources,
        }
        for region, adjacency in directions.items():
            regions.update(dict.fromkeys(reach(core, adjacency), region))
        return regions | dict.fromkeys(core, "core")

    def dead_end_layers(self):
        layers, remaining, layer = dict.fromkeys(self.pages), set(self.pages), 1
        while dead_ends := {
            page for page in remaining if not self.targets[page] & remaining
        }:
            layers.update(dict.fromkeys(dead_ends, layer))
            remaining, layer = remaining - dead_ends, layer + 1
        return layers

    def core_numbers(self):
        remaining = {
            page: set(neighbours) for page, neighbours in self.neighbours.items()
        }
        cores, k = {}, 0
        while remaining:
            page = min(remaining, key=lambda page: len(remaining[page]))
            cores[page] = k = max(k, len(remaining[page]))
            for neighbour in remaining.pop(page):
                remaining[neighbour].remove(page)
        return cores

    def modularity(self, labels):
        internal_degree, volumes = 0, Counter()
        for page, neighbours in self.neighbours.items():
            volumes[labels[page]] += len(neighbours)
            internal_degree += sum(
                labels[page] == labels[neighbour] for neighbour in neighbours
            )
        total = volumes.total()
        return internal_degree / total - sum(
            (volume / total) ** 2 for volume in volumes.values()
        )


def reach(sources, adjacency):
    """Map each reachable page to (hops, nearest source) by BFS, breaking ties by lowest ID."""
    visited = {source: (0, source) for source in sources}
    frontier = dict(visited)
    while frontier:
        candidates = defaultdict(list)
        for page, (hops, source) in frontier.items():
            for neighbour in adjacency[page]:
                if neighbour not in visited:
                    candidates[neighbour].append((hops + 1, source))
        frontier = {page: min(paths) for page, paths in candidates.items()}
        visited.update(frontier)
    return visited


def canonicalize_components(components):
    labels = {
        members: (min(members), len(members)) for members in set(components.values())
    }
    return {page: labels[members] for page, members in components.items()}


def kendall_tau(first, second):
    a, b = np.array(
        [(first[page], second[page]) for page in first.keys() & second.keys()]
    ).T
    signs = np.sign(a[:, None] - a) * np.sign(b[:, None] - b)
    return signs.sum() / (len(a) * (len(a) - 1))


def pairwise_auc(positive_scores, negative_scores):
    positive_scores = np.array(positive_scores)[:, None]
    negative_scores = np.array(negative_scores)
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()
