"""Connected components against a walk over the same edges."""

from __future__ import annotations

import random

from surveyforge.operators.components import connected_components, joined_components


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    places = list(range(300))
    random.Random(5).shuffle(places)
    got = components(spark, list(zip(places[:-1], places[1:], strict=True)))
    assert got == dict.fromkeys(range(300), 0)


def test_star_loop_repeats_and_nulls(spark):
    edges = [(7, k) for k in range(8, 40)] + [(3, 3), (7, 8), (8, 7), (None, 1), (2, None)]
    assert components(spark, edges) == {3: 3} | dict.fromkeys(range(7, 40), 7)


def test_no_edges(spark):
    assert components(spark, []) == {}


def test_further_edges_join_whole_components(spark):
    table = lambda edges: spark.createDataFrame(edges, "a long, b long")
    first, more = [(5, 6), (6, 7), (2, 9), (20, 21)], [(7, 9), (30, 31), (31, 1), (20, 20), (21, 20), (None, 5)]
    before = connected_components(table(first), "a", "b")
    rows = joined_components(before, table(more), "a", "b").collect()
    assert sorted(map(tuple, rows)) == sorted(components(spark, first + more).items())
