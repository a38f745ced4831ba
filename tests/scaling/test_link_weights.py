import math

import pytest

from linkrank.learning import spam
from tests.support import collect_by_key


def test_computes_link_weights_without_joining_features_to_edges(web, monkeypatch):
    edges, vertices = web
    labels = vertices.filter("id % 7 = 0").selectExpr(
        "id", "id > 2400 is_spam", "false held_out"
    )
    return_values = {}

    def spy_on(name):
        original = getattr(spam, name)
        monkeypatch.setattr(
            spam, name, lambda *args: return_values.setdefault(name, original(*args))
        )

    for name in ("_describe", "logistic_weights", "_weigh_links"):
        spy_on(name)
    monkeypatch.setattr(spam.MaterializedTable, "release", lambda table: None)
    weights = spam.learn_link_weights(edges, vertices, labels).collect()
    assert (
        "src_log"
        not in return_values["_weigh_links"]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )

    pages, (coefficients, intercept) = (
        collect_by_key(return_values["_describe"]),
        return_values["logistic_weights"],
    )
    links = {tuple(link) for link in edges.dropna().collect()}

    def compute_expected_weight(src, dst):
        if dst == 0:
            return 1.0
        same_site = pages[src][0] is not None and pages[src][0] == pages[dst][0]
        features = [same_site, (dst, src) in links, *pages[src][2:-3], *pages[dst][2:]]
        return min(1.0, math.exp(-intercept - coefficients @ features))

    expected = {link: compute_expected_weight(*link) for link in links}
    assert {(row.src, row.dst): row.weight for row in weights} == pytest.approx(
        expected
    )
