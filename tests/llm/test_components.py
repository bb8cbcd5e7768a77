"""Connected components of made-up links."""

import random

from wordtide.llm.components import connected_components, shorten_paths
from wordtide.llm.tables import WorkTables


def test_a_long_chain_is_shortened_at_once(spark):
    nodes = list(range(2000))
    random.Random(3).shuffle(nodes)
    links = [(a, b, 1) for a, b in zip(nodes, nodes[1:])] + [(5000, 5001, 2), (5002, 5001, 3), (7, 7, 4)]
    work = WorkTables(spark, "components-test")
    found = connected_components(spark.createDataFrame(links, "a long, b long, near long"), work)
    assert {tuple(row) for row in found.collect()} == {(i, 0) for i in nodes} | {(i, 5000) for i in (5000, 5001, 5002)}
    assert found.count() == 2003
    assert "components-0" in work.written and "components-1" not in work.written


def test_shortened_links_lead_to_the_smallest_node(spark):
    links = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("z", "y")], "u string, v string").coalesce(1)
    assert sorted(map(tuple, shorten_paths(links).collect())) == [("b", "a"), ("c", "a"), ("d", "a"), ("z", "y")]
