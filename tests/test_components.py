"""Connected groups at every quarter against a plain union-find."""

import datetime
import random

import pytest
from starling.operators.components import dated_components

DAY = 86400


def roots(links):
    """Smallest viewer of each node's group."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for u, i in links:
        a, b = sorted((find((0, u)), find((1, i))))
        parent[b] = a
    return {node: find(node)[1] for node in list(parent)}


def plain_groups(rows):
    """The expected result for (user, item, rating, rated_at, received_at in seconds) rows."""
    first = {}
    for u, i, rating, rated, received in rows:
        if rating in range(1, 6) and rated is not None and 946684800 <= rated <= received + DAY:
            day = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=rated)
            quarter = day.year * 4 + (day.month - 1) // 3
            first[u, i] = min(first.get((u, i), quarter), quarter)
    labels, main, result = {}, {}, {}
    quarters = range(min(first.values()), max(first.values()) + 1) if first else []
    for q in quarters:
        links = [pair for pair, begin in first.items() if begin <= q]
        labels[q] = roots(links)
        groups = {}
        for (kind, _), c in labels[q].items():
            groups.setdefault(c, [0, 0, 0])[kind] += 1
        for u, _ in links:
            groups[labels[q][0, u]][2] += 1
        main[q] = min(groups, key=lambda c: (-sum(groups[c][:2]), c))
        result |= {(q, c): tuple(sizes) for c, sizes in groups.items()}
    return {(q, c): (*sizes, next((t for t in quarters if t >= q and labels[t][0, c] == main[t]), None)) for (q, c), sizes in result.items()}


def test_long_chain(spark):
    links = spark.createDataFrame([(u, i, u % 3) for u in range(30) for i in (u, u + 1)], "user_id long, item_id long, step int")
    viewers, _ = dated_components(links, 3)
    assert {r.labels[2] for r in viewers.collect()} == {0}
    assert {r.user_id: r.labels[0] for r in viewers.collect()} == {u: u if u % 3 == 0 else None for u in range(30)}
