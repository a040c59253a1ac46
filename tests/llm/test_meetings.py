"""Which sets of a key are compared, however the rows come in batches. All rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from paysettle.llm import jaccard


@pytest.mark.parametrize("most,step", [(1000, 3), (1000, 100), (4, 3), (4, 1), (4, 100)])
def test_sets_of_a_key_stay_together(monkeypatch, most, step):
    monkeypatch.setattr(jaccard, "MEETING_SETS", most)
    # Key 1: ten near sizes and one far off; key 2: a single set, twice; key 3: two sets; key 5: the same two sets.
    rows = [(1, 100 + i, i) for i in range(10)] + [(1, 500, 10), (2, 50, 11), (2, 50, 11), (3, 60, 12), (3, 60, 13),
                                                   (5, 60, 12), (5, 60, 13)]
    table = pa.table(dict(zip(["key", "n", "node"], np.array(rows).T)))
    found = {}
    for batch in jaccard._meetings(80)(iter(table.to_batches(max_chunksize=step))):
        for meeting, node, _ in zip(*(c.to_pylist() for c in batch.columns)):
            found.setdefault(meeting, set()).add(node)
    groups = []
    for members in found.values():
        near = [g for g in groups if g & members]
        groups = [g for g in groups if not g & members] + [members.union(*near)]
    groups = sorted(groups, key=min)
    assert groups[0] >= set(range(10)) and groups[1:] == [{12, 13}]
    if most == 1000:
        assert 10 not in groups[0] and sorted(map(len, found.values())) == [2, 10]
