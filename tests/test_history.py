"""Cell histories against the table as it was after every single version; the mutations are made up for these tests."""

import random

import pytest
from trawl.operators.history import cell_history
from trawl.tables import SCHEMAS, table


def shown_at(log, moment):
    """Cells as of a version, by applying the rules to each mutation in turn."""
    known = [m for m in log if m[4] <= moment]
    shown = {}
    for mutation_id, row, family, qualifier, version, value, op in known:
        valid = op == "put" and family in ("grade", "course") and value is not None
        if valid and not any(d[6] == "delete_row" and d[1] == row and d[4] >= version for d in known):
            cell = (row, family, qualifier or "")
            shown[cell] = max(shown.get(cell, (version, mutation_id, value)), (version, mutation_id, value))
    return shown


@pytest.mark.parametrize("slot", [1, 7, 1000])
def test_history_shows_the_table_at_every_version(spark, slot):
    dice = random.Random(slot)
    log = []
    for i in range(300):
        version, row = dice.randrange(-20, 60), dice.choice(["a", "a", "a", "b", "c "])
        if dice.random() < 0.15:
            log.append((i, row, None, None, version, None, "delete_row"))
        else:
            log.append((i, row, dice.choice(["grade", "course", "misc"]), dice.choice([None, "", "x", "X"]), version, dice.choice(["1", "2", "", None]), "put"))
    dice.shuffle(log)
    rows = cell_history(spark.createDataFrame(log, SCHEMAS["cell_mutations"]), ["grade", "course"], slot).collect()
    deleted = {(m[1], m[4]) for m in log if m[6] == "delete_row"}
    for moment in range(-21, 61):
        periods = [r for r in rows if r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to)]
        got = {(r.row_key, r.family, r.qualifier): (r.valid_from, r.value) for r in periods}
        assert len(got) == len(periods)  # periods of a cell never overlap
        assert got == {cell: (version, value) for cell, (version, _, value) in shown_at(log, moment).items()}
    for r in rows:
        assert r.ended_by == (None if r.valid_to is None else "delete_row" if (r.row_key, r.valid_to) in deleted else "put")
