"""Speech, overlap, silence and turns, compared with a count of every millisecond."""

from __future__ import annotations

import random
from itertools import groupby

from confab import schemas
from confab.operators.transcripts import call_dynamics


def _counted(said):
    """The figures of one file from the set of labels in every millisecond."""
    said = sorted(((s, i, e, who) for i, (who, s, e) in enumerate(said) if s is not None and e is not None and e > s), key=lambda x: x[:2])
    if not said:
        return None
    first, last = said[0][0], max(x[2] for x in said)
    labels = [{who for s, _, e, who in said if s <= t < e} for t in range(first, last)]
    turns = [list(run) for _, run in groupby(said, key=lambda x: x[3])]
    return (
        sum(map(bool, labels)), sum(len(x) > 1 for x in labels), sum(not x for x in labels), len(turns) - 1,
        max(max(x[2] for x in run) - run[0][0] for run in turns),
    )


def test_dynamics_match_a_count_of_every_millisecond(spark):
    chance = random.Random(5)
    files = [[("A", 0, 10), ("B", 8, 12), ("A", 20, 30)], [], None, [("A", 5, 5), ("B", None, 3), (None, 3, None)], [(None, 1, 4), ("", 2, 3), (None, 2, 9)]]
    for _ in range(150):  # made-up utterances in any order, with ties
        starts = [chance.randrange(60) for _ in range(chance.randrange(1, 12))]
        files.append([(chance.choice(["A", "B", "C", None]), s, s + chance.randrange(-2, 25)) for s in starts])
    rows = [
        (f"downloads/x - {i}/f.json", None, 1, None if said is None else [(who, None, s, e, "t", 1.0) for who, s, e in said] + [None])
        for i, said in enumerate(files)
    ]
    found = {r.call_id: tuple(r)[2:] for r in call_dynamics(spark.createDataFrame(rows, schemas.TRANSCRIPTS)).collect()}
    assert found[0] == (22, 2, 8, 2, 10)
    assert found == {i: figures for i, said in enumerate(files) if (figures := _counted(said or []))}
