from __future__ import annotations

import random

from meteospark.operators.aliases import alias_components
from meteospark.operators.graph import connected_components


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    names = list(range(400))
    rng.shuffle(names)
    chain = list(zip(names[:300], names[1:300]))
    star = [(names[300], n) for n in names[301:350]] * 2
    edges = chain + star + [(names[399], names[399]), (None, 7), (names[350], names[351])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {n: min(names[:300]) for n in names[:300]} | {n: min(names[300:350]) for n in names[300:350]}
    want |= {names[399]: names[399]} | {n: min(names[350:352]) for n in names[350:352]}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_a_chain_of_three_hundred_keys_is_one_alias_group(spark):
    rows = [(f"k{i:03d}", f"c{i + d}") for i in range(300) for d in (0, 1)]
    got = alias_components(spark.createDataFrame(rows, "source_key string, city string"))
    assert got.distinct().count() == 300
    assert got.select("component", "keys_in_component", "cities_in_component").distinct().collect() == [("k000", 300, 301)]
