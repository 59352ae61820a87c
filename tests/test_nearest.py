import numpy as np
import pytest

from citelink.operators import nearest

COLUMNS = "vec_id long, embedding array<double>"


def found_in(spark, rows, **settings):
    table = nearest.nearest_neighbours(spark.createDataFrame(rows, COLUMNS).repartition(5), **settings)
    out = {}
    for r in sorted(table.collect(), key=lambda r: (r.vec_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.vec_id, [])) + 1
        out[r.vec_id].append((r.neighbour_id, r.cosine))
    return out


def cosines(rows):
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = x @ x.T
    np.fill_diagonal(out, -9)
    return out


@pytest.mark.parametrize("structured", [True, False])
def test_finds_at_least_nine_of_ten_true_neighbours(spark, structured, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 300)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 24))
    if structured:
        points = points * 0.2 + rng.normal(size=(60, 24))[rng.integers(60, size=3000)]
    rows = [(7 * i, x.tolist()) for i, x in enumerate(points)]
    found, true = found_in(spark, rows), cosines(rows)
    tenth = np.sort(true, axis=1)[:, -10]
    hits = 0
    for i, (key, _) in enumerate(rows):
        near = found[key]
        assert len(near) == 10 and len({x for x, _ in near} - {key}) == 10
        assert [c for _, c in near] == pytest.approx([true[i, x // 7] for x, _ in near], abs=1e-12)
        hits += sum(c >= tenth[i] - 1e-12 for _, c in near)
    assert hits >= 0.9 * 10 * len(rows)


def test_equal_scaled_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(50, 20, -1)] + [(1, [2.0, 4.0]), (2, [-1.0, -2.0]), (3, [2.0, -1.0]), (4, [1e300, 2e300])]
    rows += [(100, None), (101, []), (102, [0.0, 0.0]), (103, [nan, 1.0]), (104, [inf, 1.0]), (105, [None, 1.0]), (106, [1.0]), (107, [5.0]), (108, [1.0, 0.0, 0.0])]
    found = found_in(spark, rows)
    assert set(found) == {*range(21, 51), 1, 2, 3, 4, 106, 107}
    assert all(c == pytest.approx(1) for _, c in found[30]) and 30 not in dict(found[30]) and len(found[30]) == 10
    assert dict(found[21]).keys() <= {1, 4, *range(22, 32)} and found[106] == [(107, 1.0)]
    assert found[2][0][1] == pytest.approx(0) and found[2][0][0] == 3


def test_few_or_no_vectors(spark):
    assert found_in(spark, []) == {} and found_in(spark, [(1, [1.0])]) == {}
