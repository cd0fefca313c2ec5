"""Groups of linked items, and the tables left behind while they are found. All rows are made up for the tests."""

import os
import random

from tidecast.llm import line_dedup, near_duplicates
from tidecast.llm.groups import connected_components, merged_components
from tidecast.session import checkpoint_root


def components(found):
    return {r.id: r.component for r in found.collect()}


def test_long_chains_and_stars_are_single_components(spark):
    chain, star = list(range(100, 300)), [(50, k) for k in range(400, 440)]
    links = [*zip(chain, chain[1:]), *star, (7, 7), (9, 8), (8, 9)]
    random.Random(3).shuffle(links)
    expected = {k: 100 for k in chain} | {k: 50 for k in (50, *range(400, 440))} | {8: 8, 9: 8}
    assert components(connected_components(spark.createDataFrame(links, "a long, b long"))) == expected


def test_later_links_join_components_and_new_items(spark):
    first, more = [(1, 2), (3, 4), (5, 6)], [(4, 2), (7, 6), (8, 9), (2, 1)]
    frames = [spark.createDataFrame(x, "a long, b long") for x in (first, more)]
    merged = components(merged_components(connected_components(frames[0]), frames[1]))
    assert merged == components(connected_components(frames[0].union(frames[1]))) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8}


def test_only_tables_that_results_need_are_left(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six {'x' * (i % 3)}\nseven") for i in range(20)], "doc_id long, text string")
    for find in (line_dedup.repeated_lines, near_duplicates.near_duplicate_groups):
        before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
        found = find(docs)
        left = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
        assert len(left) <= 3 and found.count() == 20
