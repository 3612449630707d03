"""Hard negatives against all pairs of small tables."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kbflow.llm import hard_negatives as module
from kbflow.llm.hard_negatives import hard_negatives, hilbert_index

SCHEMA = "vec_id bigint, label int, embedding array<double>, score string"


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_neighbouring_cells(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    places = hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_all_vectors_of_a_block():
    rng = np.random.default_rng(3)
    anchors, block = rng.integers(-300, 300, (20, 6)), rng.integers(-300, 300, (50, 6))
    least, greatest = module._bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= greatest[:, 0]).all()


def _expected(rows):
    """All pairs of usable rows, by the definition."""
    usable = [(i, lab, np.floor(256 * np.array(v, float)).astype(int)) for i, lab, v, _ in rows
              if i is not None and lab is not None and v and None not in v and np.isfinite(v).all()]
    result = set()
    for i, lab, v in usable:
        if i % 3:
            continue
        near = sorted((-int(v @ w), j, other) for j, other, w in usable if len(w) == len(v))
        for ps, p, _ in [n for n in near if n[2] == lab and n[1] != i][:5]:
            window = [(s, j) for s, j, other in near if other != lab and 80 * -ps <= 100 * -s <= 100 * -ps]
            result |= {(i, p, rank + 1, j, -ps, -s) for rank, (s, j) in enumerate(window[:5])}
    return result


def test_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centers = rng.standard_normal((6, 8))
    rows = [(i, int(rng.integers(4)), (centers[i % 6] + 0.4 * rng.standard_normal(8)).round(1).tolist(), "old") for i in range(300)]
    rows += [(300 + i, i % 2, rows[0][2], "old") for i in range(12)]  # ties
    rows += [(400, None, rows[0][2], "old"), (402, 1, None, "old"), (405, 1, [None] * 8, "old"), (408, 1, [float("nan")] * 8, "old"),
             (411, 1, [], "old"), (414, 1, [0.0] * 8, "old"), (417, 1, [1.0, 2.0], "old"), (418, 2, [1.0, 1.9], "old"),
             (420, 1, [1.0, 2.1], "old"), (None, 1, rows[0][2], "old"), (426, 99, rows[1][2], "old")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives(table, F.col("vec_id") % 3 == 0)
    expected = _expected(rows)
    assert len(expected) > 1000 and {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_small_blocks_are_skipped_without_loss():
    """Blocks of one cluster are only read by anchors whose windows they can meet."""
    rng = np.random.default_rng(6)
    centers = 10 * np.eye(8)
    matrix = np.concatenate([np.floor(256 * (c + 0.1 * rng.standard_normal((40, 8)))) for c in centers]).astype(np.int64)
    zones = [{"block": b, "size": 8, "first_label": 0, "last_label": 1, "low": part.min(axis=0).astype(np.int32).tobytes(),
              "high": part.max(axis=0).astype(np.int32).tobytes()} for b, part in enumerate(np.split(matrix, 8))]
    scores = matrix[::40] @ matrix.T
    row = {"group": 1, "group_size": 8, "anchor_ids": list(range(8)), "anchor_labels": [0] * 8, "floors": [0] * 8,
           "anchor_vectors": matrix[::40].astype(np.int32).tobytes(), "zones": zones,
           "positives": [{"anchor": a, "positive_id": 0, "positive_score": int(scores[a].max())} for a in range(8)]}
    chosen = next(module._choose(80)([pa.RecordBatch.from_pylist([row])])).to_pylist()
    assert [(c["block"], c["readers"]) for c in chosen] == [(b, [b]) for b in range(8)]
