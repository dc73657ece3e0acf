"""Vector search and hard negatives against brute force in whole numbers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from viewtally.llm.hard_negatives import hard_negatives
from viewtally.llm.nearest import nearest
from viewtally.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, shard int"


def _rows(count: int, size: int = 6) -> list[tuple]:
    """Made-up vectors around few centres, with many ties and copies."""
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(size)] for _ in range(7)]
    rows = []
    for i in range(count):
        centre = draw.choice(centres)
        spread = draw.choice([0, 0, 0.02, 0.5])
        rows.append((i, [round(c + draw.gauss(0, spread), 2) for c in centre], draw.choice([0, 0, 0, 1, 2, 3]), "x", None))
    return rows


# Odd rows, made up for the test: nulls, not a number, infinite, empty, zero, another length, very long.
ODD = [
    (1000, None, 1, "a", 1), (1050, [0.5, None, 0.5, 0.1, 0.2, 0.3], 1, "a", 1), (1100, [math.nan] * 6, 1, "a", 1),
    (1150, [math.inf] * 6, 2, "a", 1), (1200, [], 1, "a", 1), (1201, [], 1, "a", 1), (1250, [0.0] * 6, 0, "a", 1),
    (1300, [0.5, 0.25], 0, "a", 1), (1301, [0.5, 0.5], 0, "a", 1), (1302, [0.4, 0.4], 1, "a", 1), (None, [0.5] * 6, 0, "a", 1),
    (1350, [3e38] * 6, 1, "a", 1), (1400, [2e5, 1e5, -1e5, 3.0, 2.0, 1.0], 1, "a", 1), (1401, [2e5, 1e5, 1e5, 3.0, 2.0, 1.0], 2, "a", 1),
    (1450, [0.5] * 6, None, "a", 1), (50, [-9.0] * 6, 0, "again", 1),
]


def _taking_part(rows: list[tuple]) -> dict[int, tuple[list[int], int | None]]:
    out: dict[int, tuple[list[int], int | None]] = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        if sum(x * x for x in whole) < 2**62:
            out[vec_id] = max(out.get(vec_id, ([], None)), (whole, label), key=lambda v: (v[0], -1 if v[1] is None else v[1]))
    return out


def _ranked(rows: dict, own: int, among) -> list[tuple[int, int]]:
    """(minus score, id) of all others of the same length, best first."""
    vector = rows[own][0]
    return sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, (v, label) in rows.items()
                  if i != own and len(v) == len(vector) and among(label))


@pytest.fixture(scope="module")
def rows():
    return _rows(700) + ODD


@pytest.fixture(scope="module")
def exact(rows):
    # through single precision, as the column stores it
    import numpy as np

    return _taking_part([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows])


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(65_536, 8_192), (60, 4)])
def test_nearest_are_those_of_brute_force(spark, rows, exact, shard_rows, block_rows):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    found = nearest(vectors, vectors.where("id % 50 = 0"), 5, shard_rows, block_rows)
    want = {(q, rank, i, -s) for q in exact if q % 50 == 0
            for rank, (s, i) in enumerate(_ranked(exact, q, lambda _: True)[:5], 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(65_536, 8_192), (60, 4)])
def test_hard_negatives_are_those_of_brute_force(spark, rows, exact, shard_rows, block_rows):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("label"))
    found = hard_negatives(vectors, F.col("id") % 50 == 0, shard_rows=shard_rows, block_rows=block_rows)
    want = set()
    labelled = {i: row for i, row in exact.items() if row[1] is not None}
    for anchor in (i for i in labelled if i % 50 == 0):
        label = labelled[anchor][1]
        others = _ranked(labelled, anchor, lambda x, own=label: x != own)
        for positive, at in _ranked(labelled, anchor, lambda x, own=label: x == own)[:5]:
            fitting = [(s, i) for s, i in others if 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            want |= {(anchor, at, rank, i, -positive, -s) for rank, (s, i) in enumerate(fitting, 1)}
    got = [tuple(r) for r in found.collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_empty_tables_have_no_neighbours(spark):
    vectors = integer_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", F.col("label"))
    assert nearest(vectors, vectors).count() == 0
    assert hard_negatives(vectors, F.col("id") % 50 == 0).count() == 0
