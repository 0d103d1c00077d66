"""Exact, skew-proof replay of a finite-state machine per key.

Each event carries a transition map over a small state space (``fn[s]`` is
the next state from state ``s``). Replaying a key's events in order is a
prefix composition of those maps, which is associative, so it can be split:

* keys with at most ``block`` events are folded in one grouped
  ``aggregate`` (the common case, one shuffle);
* keys with more events are cut into chunks of ``block`` consecutive
  positions; each chunk's composed map is computed in parallel, the chunk
  start states come from the same procedure applied recursively to the
  chunks, and each chunk is then replayed from its own start state.

No group ever holds more than ``block`` events, so a key holding a third of
all events is spread over many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import shared_root

DEFAULT_BLOCK = 1024


def transition_table(rows: list[list[int]]) -> Column:
    """A literal ``array<array<int>>``: ``table[code][state]`` is the next state."""
    return F.array(*[F.array(*[F.lit(int(x)) for x in row]) for row in rows])


def _fold_from(seq: Column, start: Column) -> Column:
    """States before each element of a sorted ``array<struct<pos, fn>>``, starting at ``start``."""
    init = F.struct(start.alias("s"), F.array().cast("array<int>").alias("b"))
    return F.aggregate(
        seq, init,
        lambda acc, e: F.struct(F.element_at(e["fn"], acc["s"] + 1).alias("s"),
                                F.array_append(acc["b"], acc["s"]).alias("b")))


def _compose(seq: Column, n_states: int) -> Column:
    """The map of applying every element of a sorted ``array<struct<pos, fn>>`` in turn."""
    identity = F.array(*[F.lit(i) for i in range(n_states)])
    return F.aggregate(seq, identity,
                       lambda m, e: F.transform(m, lambda s: F.element_at(e["fn"], s + 1)))


def _explode_befores(grouped: DataFrame, key: str, start: Column) -> DataFrame:
    folded = grouped.select(key, "seq", _fold_from(F.col("seq"), start)["b"].alias("b"))
    pairs = F.transform(F.col("seq"), lambda e, i: F.struct(e["pos"].alias("pos"),
                                                            F.element_at(F.col("b"), i + 1).alias("before")))
    return folded.select(key, F.inline(pairs))


def prefix_states(items: DataFrame, initial: DataFrame | None, key: str, default_state: int, n_states: int,
                  block: int | None = DEFAULT_BLOCK) -> DataFrame:
    """State before each item when a key's items are applied in ``pos`` order.

    ``items`` has ``key``, ``pos`` (unique within a key) and ``fn``
    (``array<int>`` of length ``n_states``); ``initial`` has ``key`` and
    ``state``; keys absent from it start at ``default_state``. Without
    ``initial`` the items carry their key's ``state`` themselves. Returns
    ``key``, ``pos`` and ``before``. Without a ``block`` no key is split; for
    callers that know that all keys are short.
    """
    if initial is not None:
        items = items.select(key, "pos", "fn").join(initial.select(key, "state"), key, "left")
    items = items.select(key, "pos", "fn", "state")
    start = F.coalesce(F.col("state"), F.lit(default_state))
    steps = [F.array_sort(F.collect_list(F.struct("pos", "fn"))).alias("seq"), F.min("state").alias("state")]

    def fold_whole(short: DataFrame) -> DataFrame:
        return _explode_befores(short.groupBy(key).agg(*steps), key, start)

    if block is None:
        return fold_whole(items)
    shared_root(items.sparkSession)
    items = items.where(F.col(key).isNotNull())
    # one row per ``block`` items at most, so the long keys can be sent to every task
    big = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block).select(key).checkpoint()
    if big.isEmpty():
        return fold_whole(items)
    result = fold_whole(items.join(F.broadcast(big), key, "left_anti"))
    chunks = (items.join(F.broadcast(big), key, "left_semi")
              .withColumn("_chunk", F.floor(F.col("pos") / block).cast("bigint"))
              .groupBy(key, "_chunk")
              .agg(*steps)
              .checkpoint())
    chunk_maps = chunks.select(key, F.col("_chunk").alias("pos"), _compose(F.col("seq"), n_states).alias("fn"), "state")
    chunk_starts = prefix_states(chunk_maps, None, key, default_state, n_states, block)
    inner = chunks.drop("state").join(chunk_starts.select(key, F.col("pos").alias("_chunk"), F.col("before").alias("state")),
                        [key, "_chunk"])
    return result.unionByName(_explode_befores(inner, key, F.col("state")))
