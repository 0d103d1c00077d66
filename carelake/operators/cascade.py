"""Cascading deletes along the fixed foreign-key graph.

Deleted keys flow from parents to children (users to caregivers and members;
members to addresses, jobs and appointments; caregivers to applications and
appointments; jobs to applications). Each table loses the rows named directly
plus the rows whose parent key was deleted; rows that were already orphans
stay, because only keys that were actually deleted propagate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.schema import ENTITY_TABLES, FOREIGN_KEYS, PRIMARY_KEYS
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize
from carelake.tables import Tables


def deleted_keys(t: Tables, table: str, ids: DataFrame, id_col: str | None = None,
                 cut_lineage: bool = True) -> dict[str, DataFrame]:
    """Primary keys removed from each table when the ``ids`` rows of ``table`` are deleted.

    Each table's key set feeds its children's sets and that table's own
    delete and count, so by default each set is written once to the shared
    folder; later plans then read the keys instead of re-deriving the whole
    chain from the root. As the size of a written set is known, a small one is
    broadcast and the tables that lose rows aren't shuffled.
    """
    gone: dict[str, DataFrame] = {}
    run = new_run_dir(ids.sparkSession, "deleted_keys") if cut_lineage else None
    for name in ENTITY_TABLES:
        pk = PRIMARY_KEYS[name]
        sources = []
        if name == table:
            sources.append(ids.select(F.col(id_col or pk).alias(pk)))
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child == name and parent in gone:
                hit = t.get(name).join(gone[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column)), column,
                                       "left_semi")
                sources.append(hit.select(pk))
        if sources:
            keys = reduce(lambda a, b: a.unionByName(b), sources)
            found = t.get(name).select(pk).join(keys.distinct(), pk, "left_semi").distinct()
            gone[name] = materialize(found, run, name) if cut_lineage else found
    return gone


def apply_deletions(t: Tables, gone: dict[str, DataFrame]) -> tuple[Tables, DataFrame]:
    """Remove the given keys from each table; also return rows deleted per table (all seven)."""
    changed = {name: t.get(name).join(keys, PRIMARY_KEYS[name], "left_anti") for name, keys in gone.items()}
    counts = []
    for name in ENTITY_TABLES:
        if name in gone:
            n = t.get(name).join(gone[name], PRIMARY_KEYS[name], "left_semi").agg(F.count(F.lit(1)).alias("n"))
        else:
            n = t.get(name).limit(0).agg(F.count(F.lit(1)).alias("n"))
        counts.append(n.select(F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("rows_deleted")))
    return t.with_tables(**changed), reduce(lambda a, b: a.unionByName(b), counts)


def cascade_delete(t: Tables, table: str, ids: DataFrame, id_col: str | None = None) -> tuple[Tables, DataFrame]:
    """Delete ``ids`` from ``table`` with every descendant row.

    Returns the new snapshot and ``(table_name, rows_deleted)`` for all seven tables.
    """
    return apply_deletions(t, deleted_keys(t, table, ids, id_col))


def delete_users_everywhere(t: Tables, ids: DataFrame, id_col: str = "user_id") -> tuple[Tables, DataFrame]:
    """Delete users with every descendant, plus every appointment naming them on either side.

    An appointment can name a user whose caregiver or member row is missing;
    deleting the user removes it as well.
    """
    gone = deleted_keys(t, "users", ids, id_col)
    users = gone["users"].select("user_id")
    naming = (t.appointments.join(users.select(F.col("user_id").alias("caregiver_user_id")), "caregiver_user_id",
                                  "left_semi").select("appointment_id")
              .unionByName(t.appointments.join(users.select(F.col("user_id").alias("member_user_id")),
                                               "member_user_id", "left_semi").select("appointment_id")))
    gone["appointments"] = materialize(gone["appointments"].unionByName(naming).distinct(), new_run_dir(ids.sparkSession, "deleted_keys"), "appointments")
    return apply_deletions(t, gone)
