"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search prunes by coordinates.  Rows of similar length share a bucket, which keeps a sorted list for every coordinate
of their directions.  The score that a row has to reach bounds the angle to the anchor, and with it the values that each
coordinate may have.  The anchor's largest coordinates have the narrowest ranges; rows within all of them are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.storage import stored
from boxpulse.llm.vectors import best, compared, highest, in_blocks, matrix, one_row_per_id, whole_vectors

# Lengths in one bucket differ by this factor at most.
LENGTH_STEP = 1.05
FOCUS_COORDINATES = 5
SLACK = 1e-9


class LengthBucket:
    """Vectors of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        lengths = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = lengths.min(initial=np.inf), lengths.max(initial=0)
        self.directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, score: float) -> np.ndarray:
        """Places of all vectors whose inner product with ``anchor`` may be ``score`` or more."""
        length = np.linalg.norm(anchor)
        reach = length * (self.longest if score > 0 else self.shortest)
        if not len(self.ids) or score > reach * (1 + SLACK):
            return np.zeros(0, dtype=np.int64)
        if not reach or score <= -reach:
            return np.arange(len(self.ids))
        direction, angle = anchor / length, np.arccos(min(1.0, score / reach))
        focus = np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]
        own = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle)) - SLACK
        high = np.cos(np.maximum(0, own - angle)) + SLACK
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, side="right"))
                 for f, a, b in zip(focus, low, high)]
        narrow = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        left = self.order[slice(*spans[narrow]), focus[narrow]]
        for i, f in enumerate(focus):
            if i != narrow:
                values = self.directions[left, f]
                left = left[(values >= low[i]) & (values <= high[i])]
        return left


def _aligned(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors with the same number of coordinates."""
    vectors = matrix(rows["vector"])
    wanted = matrix(anchors["vector"], vectors.shape[1])
    return wanted, np.pad(vectors, ((0, 0), (0, wanted.shape[1] - vectors.shape[1])))


def _table(names: list[str], found: list[tuple]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * len(names)
    return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(names, columns)})


def _positives(k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            wanted, vectors = _aligned(anchors, rows)
            own, ids = anchors["anchor_id"].to_numpy(), rows["vec_id"].to_numpy()
            labels, of_rows = anchors["label"].to_numpy(), rows["label"].to_numpy()
            for label in np.unique(labels):
                same = np.flatnonzero(of_rows == label)
                bucket = LengthBucket(vectors[same], ids[same])
                for a in np.flatnonzero(labels == label):
                    # Any k rows set the score that others have to reach.
                    others = np.flatnonzero(bucket.ids[:k + 1] != own[a])[:k]
                    least = (bucket.vectors[others] @ wanted[a]).min() if len(others) == k else -np.inf
                    at = bucket.reaching(wanted[a], least)
                    at = at[bucket.ids[at] != own[a]]
                    scores = bucket.vectors[at] @ wanted[a]
                    top = highest(scores, bucket.ids[at], k)
                    found.append((np.full(len(top), own[a]), bucket.ids[at][top], scores[top]))
        return _table(["anchor_id", "positive_id", "positive_score"], found)
    return run


def _negatives(k: int, low: int, high: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            wanted, vectors = _aligned(anchors, rows)
            bucket, of_rows = LengthBucket(vectors, rows["vec_id"].to_numpy()), rows["label"].to_numpy()
            for a, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in (
                    "anchor_id", "label", "positives")))):
                at = bucket.reaching(wanted[a], min(low * p["positive_score"] for p in positives) / 100)
                at = at[of_rows[at] != label]
                scores = bucket.vectors[at] @ wanted[a]
                for p in positives:
                    score = p["positive_score"]
                    fit = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
                    fit = fit[highest(scores[fit], bucket.ids[at[fit]], k)]
                    found.append((np.full(len(fit), anchor), np.full(len(fit), p["positive_id"]),
                                  np.full(len(fit), score), bucket.ids[at[fit]], scores[fit]))
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)
    return run


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10,
                   band_percent: tuple[int, int] = (30, 90), steps: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each of ``anchors``.

    Both tables hold ``vec_id``, ``vector`` and ``label``.  Scores are inner products of vectors whose components count in
    whole ``steps``-ths, rounded down; the highest come first, ties by smaller ``vec_id``.  An anchor's positives are the
    first other rows of its label.  Each positive gets the first rows of other labels that score within ``band_percent`` of
    it, as higher ones are likely to be positives without the label.

    Rows without an id, a label or a vector, or with a NULL or non-finite component, take no part.  A shorter vector counts
    as ending in zeros.  Of rows that repeat an id, the one with the smallest label and vector counts.
    """
    rows, anchors = (one_row_per_id(whole_vectors(df.select("vec_id", "label", "vector").where("label is not null"),
                                                  steps=steps), "vec_id") for df in (rows, anchors))
    anchors = anchors.withColumnRenamed("vec_id", "anchor_id")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = F.when(square > 0, F.floor(F.log(square) / (2 * np.log(LENGTH_STEP)))).otherwise(F.lit(-10**6)).cast("int")
    rows, blocks = in_blocks(rows.withColumn("length", length), "vec_id", like="length")
    close = compared(anchors, "anchor_id", rows, blocks, _positives(positives),
                     "anchor_id bigint, positive_id bigint, positive_score bigint")
    close = best(close, ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = close.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(pairs, "anchor_id"))
    found = compared(anchors, "anchor_id", rows, blocks, _negatives(negatives, *band_percent),
                     "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
