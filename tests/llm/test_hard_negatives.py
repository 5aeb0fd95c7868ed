"""Hard negatives against a ranking of all rows, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skywarden.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int"  # `score` clashes with a working column


def mined(rows, every, positives=5, negatives=3):
    usable = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
              if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for anchor in (i for i in usable if i % every == 0):
        label, vector = usable[anchor]
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if usable[i][0] == label][:positives]:
            top = scores[positive]
            fits = [i for i in ranked if usable[i][0] != label and 50 * top <= 100 * scores[i] <= 95 * top]
            out += [(anchor, positive, n, i, top, scores[i]) for n, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sent", [32 << 20, 400])
def test_negatives_equal_a_full_ranking(spark, monkeypatch, sent):
    monkeypatch.setattr(hn, "SENT", sent)  # a few bytes: many rounds
    draw = random.Random(sent)
    # Coarse components give many ties; some vectors are short or copies of each other.
    rows = [(i, [draw.randint(-2, 4) / 8 for _ in range(draw.choice([3, 6, 6, 6]))], draw.randint(0, 3), 0) for i in range(150)]
    rows += [(1000 + i, rows[5][1], rows[5][2], 0) for i in range(20)]
    rows += [(200, None, 1, 0), (201, [float("nan")], 1, 0), (202, [0.5, None], 1, 0), (203, [float("inf")], 1, 0), (205, [0.5], None, 0),
             (None, [0.5], 1, 0), (210, [], 1, 0), (215, [1e6, 1e6], 9, 0), (216, [1.0], 9, 0), (217, [0.01], 2, 0)]
    frame = spark.createDataFrame(rows + rows[:40], SCHEMA)
    got = sorted(tuple(r) for r in hn.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect())
    assert got == mined(rows, 5)
    assert hn.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hn.mine_hard_negatives(frame.where("vec_id = 0"), F.col("vec_id") % 5 == 0).count() == 0
