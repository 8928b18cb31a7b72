"""Hard negatives against brute force. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstone.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, id long, score long"


def brute_force(rows, is_anchor, n_positives=5, n_negatives=3):
    known = {i: (label, np.floor(np.array(v) * 256)) for i, label, v, *_ in rows
             if label is not None and v is not None and None not in v and np.isfinite(v).all()}
    width = max(len(v) for _, v in known.values())
    padded = {i: np.pad(v, (0, width - len(v))) for i, (_, v) in known.items()}
    found = []
    for a in filter(is_anchor, known):
        scores = sorted((-int(padded[a] @ padded[i]), i) for i in known if i != a)
        for p, positive in [x for x in scores if known[x[1]][0] == known[a][0]][:n_positives]:
            inside = [(-s, i) for s, i in scores if known[i][0] != known[a][0] and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(a, positive, r + 1, i, -p, s) for r, (s, i) in enumerate(inside[:n_negatives])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Ties, a class with most rows, short and empty vectors, and rows that take no part."""
    rng = np.random.default_rng(3)
    out = [(i, "common" if i % 3 else f"c{i % 4}", (rng.standard_normal(6) + 0.7).tolist()) for i in range(400)]
    out += [(1000 + i, "copy" if i % 2 else "common", out[4][2]) for i in range(60)]
    out += [(2000, "short", [1.0]), (2001, "common", []), (2002, None, [1.0, 2.0]), (2003, "common", None),
            (2004, "common", [1.0, None]), (2005, "common", [float("nan")]), (2006, "common", [float("inf")]),
            (2007, "lonely", [9.0] * 6)]
    return [(*row, row[0], 0) for row in out]


def test_hard_negatives_equal_brute_force(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = mine_hard_negatives(vectors, F.col("id") % 10 == 0).collect()
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert sorted(map(tuple, found)) == expected


def test_a_positive_of_score_zero_meets_equal_negatives(spark):
    """The negative has the smaller id, so it must not pass by before the window opens."""
    vectors = spark.createDataFrame([(10, "a", [1.0, 0.0], 0, 0), (9, "a", [0.0, 1.0], 0, 0), (1, "b", [0.0, 2.0], 0, 0)],
                                    SCHEMA)
    found = mine_hard_negatives(vectors, F.col("id") == 10).collect()
    assert list(map(tuple, found)) == [(10, 9, 1, 1, 0, 0)]


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = F.col("id") % 50 == 0
    once, twice = mine_hard_negatives(vectors, anchors), mine_hard_negatives(vectors.union(vectors), anchors)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert mine_hard_negatives(vectors.limit(0), anchors).count() == 0
