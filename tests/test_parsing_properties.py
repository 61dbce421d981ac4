"""Timestamp parsing agrees with a brute-force Python parser on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions.columns import WALLCLOCK_PATTERN, parse_wallclock


def python_parse(text):
    if text is None or not re.match(WALLCLOCK_PATTERN, text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.integers
stamp = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    digits(1, 9999), digits(0, 13), digits(0, 32), digits(0, 25), digits(0, 61), digits(0, 61),
)
noise = st.one_of(st.none(), st.just(""), st.text(max_size=20), stamp.map(lambda s: s + " "), stamp.map(lambda s: s[:10]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(stamp, noise), min_size=1, max_size=60))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got == [python_parse(t) for t in texts]


version = st.tuples(
    st.integers(1, 6),  # key
    st.one_of(st.none(), st.integers(0, 5)),  # change time (NULL allowed)
    st.sampled_from(["f1", "f2", "f3"]),  # source file
    st.text(alphabet="abc", max_size=2),  # payload
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=25), st.randoms())
def test_upsert_is_order_free_and_idempotent(spark, versions, rnd):
    from strata.operators.upsert import merge_latest

    # A row's position is unique, as a stored position is.
    rows = [(k, ts, f, pos, v) for pos, (k, ts, f, v) in enumerate(versions)]
    schema = "k long, ts long, f string, pos long, v string"
    order = ["ts", "f", "pos"]
    frames = [spark.createDataFrame(b, schema) for b in (rows[i::3] for i in range(3)) if b]
    shuffled = frames[:]
    rnd.shuffle(shuffled)

    def apply(seq):
        stored = None
        for b in seq:
            stored = merge_latest(stored, b, "k", order)
        return sorted(tuple(r) for r in stored.select("k", "v").collect())

    forward = apply(frames)
    assert forward == apply(shuffled) == apply(frames + frames[:1])
    # Brute force: per key the greatest (time, file, position), NULL time lowest.
    best = {}
    for k, ts, f, pos, v in rows:
        rank = (ts is not None, ts if ts is not None else 0, f, pos)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, v)
    assert forward == sorted((k, b[1]) for k, b in best.items())
