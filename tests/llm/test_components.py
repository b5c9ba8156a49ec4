"""Connected components against a plain search that merges one link at a time."""

from __future__ import annotations

import random

from boardwise.llm.components import connected_components


def merged(links):
    label = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {node: low if part == high else part for node, part in label.items()}
    return label


def test_chains_stars_repeats_and_random_links(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    shuffled = draw.sample(range(100, 140), 40)
    links = [*chain, *zip(shuffled, shuffled[1:]), *((299, i) for i in range(200, 230)), (3, 2), (3, 2),
             *((draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60))]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == merged(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
