"""Vector searches against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from boxpulse.llm import hard_negatives, nearest, vectors

SCHEMA = "vec_id bigint, label int, vector array<float>, rank int, score string"


def made_up_rows(seed: int, n: int = 300, width: int = 19) -> list[tuple]:
    """Vectors of very different lengths, with copies, zeros, shorter ones, and some that can't be compared."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        size = 10 ** rng.uniform(-2, 1)
        vector = [float(np.float32(rng.gauss(0.2, 1) * size)) for _ in range(width)]
        rows.append((i, rng.choice([0, 0, 0, 1, 2]), vector))
    rows[5:40] = [(i, i % 3, rows[4][2]) for i in range(5, 40)]
    odd = [None, [], [0.0] * width, [1.0] * (width - 4), [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    rows += [(n + i, 1, v) for i, v in enumerate(odd)] + [(n + 20, None, [1.0] * width), (None, 1, [1.0] * width)]
    return rows + [rows[1]] * 3


def whole(rows, labelled: bool = False) -> dict[int, tuple]:
    """Label and whole components of the rows that take part."""
    return {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
            and (label is not None or not labelled)}


def product(a, b) -> int:
    return sum(x * y for x, y in zip(a, b))


def frame(spark, rows):
    """The rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)


@pytest.fixture(params=["few blocks", "many blocks"])
def blocks(request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(vectors, "BLOCK_VECTORS", 20)


def test_nearest_rows_equal_a_full_comparison(spark, blocks):
    rows = made_up_rows(1)
    known = whole(rows)
    expected = {}
    for q in (i for i in known if i % 5 == 0):
        scores = sorted((-product(known[q][1], v), i) for i, (_, v) in known.items() if i != q)[:5]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    df = frame(spark, rows)
    found = nearest.nearest_rows(df.where("vec_id % 5 = 0"), df).collect()
    assert len(found) == len(expected)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == expected


def test_hard_negatives_equal_a_full_comparison(spark, blocks):
    rows = made_up_rows(2)
    known = whole(rows, labelled=True)
    expected = {}
    for a in (i for i in known if i % 6 == 0):
        label, vector = known[a]
        scores = sorted((-product(vector, v), i) for i, (_, v) in known.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if known[i][0] == label][:5]:
            fit = [(i, -s) for s, i in scores if known[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            expected |= {(a, positive, rank): (i, p, s) for rank, (i, s) in enumerate(fit, 1)}
    df = frame(spark, rows)
    found = hard_negatives.hard_negatives(df.where("vec_id % 6 = 0"), df).collect()
    assert len(found) == len(expected) > 300
    assert {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score)
            for r in found} == expected


def test_searches_over_few_rows_or_none(spark):
    for rows in ([], [(1, 1, [1.0])], [(1, 1, None)]):
        df = frame(spark, rows)
        assert nearest.nearest_rows(df, df).collect() == []
        assert hard_negatives.hard_negatives(df, df).collect() == []


def test_coordinate_ranges_keep_every_row_that_reaches_the_score():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(2000, 8))
    rows *= rng.uniform(1, 1.05, size=(2000, 1)) / np.linalg.norm(rows, axis=1)[:, None]
    bucket = hard_negatives.LengthBucket(rows, np.arange(len(rows)))
    for anchor in rng.normal(size=(20, 8)):
        scores = rows @ anchor
        score = np.sort(scores)[-10]
        kept = set(bucket.reaching(anchor, score))
        assert set(np.flatnonzero(scores >= score)) <= kept
        assert len(kept) < len(rows) / 2


def test_segment_statistics_bound_the_product():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 50, 21))
    exact = a @ b.T
    wide, narrow = ((nearest.segment_statistics(a, s) @ nearest.segment_statistics(b, s).T) for s in (3, 21))
    assert (wide >= exact - 1e-9).all()
    assert np.allclose(narrow, exact)
