"""Connected components against a plain search."""

from __future__ import annotations

import random

from tallysheet.operators.graph import components


def test_components_of_chains_hubs_and_loops(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (8, 9), (9, 8)]
    pairs += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    best = {}
    links = [(a, b) for a, b in pairs if a is not None and a != b]
    for a, b in links:
        best[a], best[b] = a, b
    for _ in best:
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
    got = components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == best
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
