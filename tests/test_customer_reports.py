"""Customer reports against their reference SQL, and the components operator against brute force."""

import pytest


def test_components_long_chain_and_two_centres(spark):
    from motionlake.operators.components import connected_components

    # A path of 40 nodes, a second component with two centres, and an isolated pair.
    path = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(39)]
    extra = [("x1", "y"), ("x2", "y"), ("x3", "x2"), ("p", "q")]
    edges = spark.createDataFrame(path + extra, "a string, b string")
    got = dict(connected_components(edges).collect())
    assert {got[f"n{i:02d}"] for i in range(40)} == {"n00"}
    assert {got[n] for n in ("x1", "x2", "x3", "y")} == {"x1"}
    assert got["p"] == got["q"] == "p"
    assert len(got) == 40 + 4 + 2
