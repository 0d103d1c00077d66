"""Property tests: the skew-splitting fold and id assignment equal their sequential definitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators.fold import prefix_states, transition_table
from carelake.operators.ids import assign_ids

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def machines(draw):
    n_states = draw(st.integers(2, 5))
    n_codes = draw(st.integers(1, 4))
    table = [[draw(st.integers(0, n_states - 1)) for _ in range(n_states)] for _ in range(n_codes)]
    n_keys = draw(st.integers(1, 4))
    hot = draw(st.floats(0.0, 0.9))
    events = []
    for pos in draw(st.lists(st.integers(1, 5000), min_size=1, max_size=120, unique=True)):
        key = 0 if draw(st.floats(0, 1)) < hot else draw(st.integers(0, n_keys - 1))
        events.append((key, pos, draw(st.integers(0, n_codes - 1))))
    initial = {k: draw(st.integers(0, n_states - 1)) for k in range(n_keys) if draw(st.booleans())}
    block = draw(st.sampled_from([2, 3, 7, 1024]))
    return n_states, table, events, initial, block


@SETTINGS
@given(machines())
def test_fold_equals_sequential_replay(spark, case):
    n_states, table, events, initial, block = case
    items = spark.createDataFrame(events, "k long, pos long, code int").select(
        "k", "pos", F.element_at(transition_table(table), F.col("code") + 1).alias("fn"))
    init = spark.createDataFrame(list(initial.items()) or [(99, 0)], "k long, state int")
    got = {(r.k, r.pos): r.before for r in prefix_states(items, init, "k", 0, n_states, block).collect()}
    state = dict(initial)
    want = {}
    for k, pos, code in sorted(events, key=lambda e: e[1]):
        s = state.get(k, 0)
        want[(k, pos)] = s
        state[k] = table[code][s]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=300, unique=True), st.integers(0, 10**6))
def test_ids_are_dense_and_follow_order(spark, seqs, start):
    df = spark.createDataFrame([(s,) for s in seqs], "request_seq long")
    out = assign_ids(df, "request_seq", "new_id", F.lit(start)).collect()
    assert sorted((r.request_seq, r.new_id) for r in out) == [(s, start + i + 1) for i, s in enumerate(sorted(seqs))]
