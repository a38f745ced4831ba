"""DataFrame transformations.

The operators share these schemas:

- ``edges(src, dst)``: links, possibly with duplicates
- ``vertices(id)``: pages, with a ``site`` where an operator needs one
- ``ranks(id, rank)``
- ``adjacency(id, links, rank)``: a page with the array of its targets
- ``shares(src, dst, share)``: the rank contribution of each link
- ``inflow(id, inflow)``: the rank that each page receives

A ``sentinel`` is an id that means "no page": a link to it counts towards its source's out-degree,
but its contribution is dangling mass. Without a sentinel, every id is a page.
"""
