"""The history of a cell table: every value with the versions between which it was current.

A cell or row that takes a large share of all mutations must not end up in one task.  So versions are cut into slots,
and each change looks for the next one within its slot; what lies in later slots comes from one summary a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.operators.cells import CELL_KEY, accepted_mutations
from trawl.session import checkpoint_dir

SLOT = 3_600_000  # versions in a slot; an hour if they are milliseconds


def with_next(changes: DataFrame, group: list[str], mark: str, name: str, own: bool) -> DataFrame:
    """Add as ``name`` the lowest ``mark`` of the group's changes with a higher ``version``, or with ``own`` an equal one too.

    ``mark`` is a change's version, or null if the change doesn't count.  Changes carry their ``slot``.
    """
    newest_first = Window.partitionBy(*group, "slot").orderBy(F.desc("version"))
    nearer = (newest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow) if own
              else newest_first.rowsBetween(Window.unboundedPreceding, -1))
    later_slots = Window.partitionBy(*group).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    later = (changes.groupBy(*group, "slot").agg(F.min(mark).alias("_first"))
             .select(*group, "slot", F.min("_first").over(later_slots).alias("_later")))
    return (changes.withColumn("_near", F.min(mark).over(nearer)).join(later, [*group, "slot"])
            .withColumn(name, F.coalesce("_near", "_later")).drop("_near", "_later"))


def cell_history(mutations: DataFrame, families: list[str], slot: int = SLOT) -> DataFrame:
    """One row for every put that was ever current: ``value`` from version ``valid_from`` until before ``valid_to``.

    ``valid_to`` is null while the value is current; otherwise ``ended_by`` tells whether a ``put`` or a ``delete_row`` ended it.
    Of puts with the same version the one with the highest mutation id counts; a put deleted at its own version never was current.
    """
    log = accepted_mutations(mutations, families)
    puts = log.where(F.col("op") == "put").groupBy(*CELL_KEY, "version").agg(F.max_by("value", "mutation_id").alias("value"))
    deletes = log.where(F.col("op") == "delete_row").select("row_key", "version", F.col("version").alias("deleted")).distinct()
    changes = puts.unionByName(deletes, allowMissingColumns=True).withColumn("slot", F.expr(f"version div {int(slot)}"))
    checkpoint_dir(mutations.sparkSession)
    changes = changes.checkpoint()  # read four times below
    erased = with_next(changes, ["row_key"], "deleted", "next_delete", own=True).where("deleted is null")
    periods = with_next(erased, CELL_KEY, "version", "next_put", own=False).where(~F.col("next_delete").eqNullSafe(F.col("version")))
    valid_to = F.least("next_delete", "next_put")  # skips nulls
    ended_by = F.when(valid_to == F.col("next_delete"), "delete_row").when(valid_to.isNotNull(), "put")
    return periods.select(*CELL_KEY, F.col("version").alias("valid_from"), valid_to.alias("valid_to"), "value", ended_by.alias("ended_by"))
