"""Operators against brute-force Python on generated inputs.

Generated lines and graphs are made up for the tests.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionlake.operators.components import connected_components
from motionlake.schemas import STEP_TRAINER
from motionlake.sources.json_lines import read_lines_declared, read_lines_skip_malformed

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# -- strict JSON typing -------------------------------------------------------

KEYS = ["sensorReadingTime", "serialNumber", "distanceFromObject", "sensorreadingtime", "extra"]
VALUES = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=5),
    st.none(),
    st.booleans(),
    st.lists(st.integers(), max_size=2),
)
OBJECTS = st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=5)


def _render(obj) -> st.SearchStrategy:
    text = json.dumps(obj)
    return st.sampled_from([text, "  " + text + " ", text[:-1], text + "]", text + " {}", "[" + text + "]", "x" + text])


LINES = st.lists(OBJECTS.flatmap(_render) | st.sampled_from(["", "   ", "not json", "\x00"]), min_size=1, max_size=12)


def _expected(line):
    text = line.strip(" \t\n\r\x0b\x0c")
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def as_int(v, bits):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    serial = obj.get("serialNumber")
    return (
        as_int(obj.get("sensorReadingTime"), 64),
        serial if isinstance(serial, str) else None,
        as_int(obj.get("distanceFromObject"), 32),
    )


@SETTINGS
@given(LINES)
def test_line_typing_matches_python_json(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    expected = sorted((e for e in map(_expected, lines) if e is not None), key=repr)
    got = sorted((tuple(r) for r in read_lines_skip_malformed(df, STEP_TRAINER).collect()), key=repr)
    assert got == expected
    declared = read_lines_declared(df, STEP_TRAINER).collect()
    assert len(declared) == sum(1 for line in lines if line.strip(" \t\n\r\x0b\x0c"))


# -- sessions -------------------------------------------------------------------

POINTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(min_value=-5000, max_value=20000))),
    max_size=40,
)


def _sessions(rows, gap):
    out = []
    for key in {k for k, t in rows if k is not None}:
        times = sorted({t for k, t in rows if k == key and t is not None})
        starts = [t for i, t in enumerate(times) if i == 0 or t - times[i - 1] > gap]
        for i, s in enumerate(starts):
            end = max(t for t in times if t >= s and (i + 1 == len(starts) or t < starts[i + 1]))
            n = sum(1 for k, t in rows if k == key and t is not None and s <= t <= end)
            out.append((key, s, end, n))
    return sorted(out)


# -- connected components ------------------------------------------------------

EDGES = st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=40)


def _components(edges):
    """Least node of each node's component, by union-find over edges that are not self-loops."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@SETTINGS
@given(EDGES)
def test_components_match_union_find(spark, edges):
    named = [(f"n{a:02d}", f"n{b:02d}") for a, b in edges]
    df = spark.createDataFrame(named, "a string, b string")
    got = dict(tuple(r) for r in connected_components(df).collect())
    want = {f"n{n:02d}": f"n{m:02d}" for n, m in _components(edges).items()}
    assert got == want
