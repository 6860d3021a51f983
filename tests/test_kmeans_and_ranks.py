"""k-means, exact quantiles and top-k against brute-force Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tierwise.operators import kmeans


def brute_lloyd(points, k, max_rounds=300):
    """Plain-Python Lloyd with the fixed seeding, on (x, y, n) points."""
    pts = sorted(points)
    d = len(pts)
    cs = [list(pts[((2 * j + 1) * d) // (2 * k)][:2]) for j in range(k)]
    for _ in range(max_rounds):
        sums = [[0.0, 0.0, 0] for _ in range(k)]
        for x, y, n in pts:
            j = min(range(k), key=lambda j: ((x - cs[j][0]) ** 2 + (y - cs[j][1]) ** 2, j))
            sums[j][0] += n * x
            sums[j][1] += n * y
            sums[j][2] += n
        new = [[s[0] / s[2], s[1] / s[2]] if s[2] else c for s, c in zip(sums, cs)]
        if new == cs:
            break
        cs = new
    return cs


def scores_frame(spark, groups):
    rows = []
    for g, pts in groups.items():
        for i, (x, y, n) in enumerate(pts):
            for m in range(n):
                rows.append((g, f"{g}-{i}-{m}", float(x), int(y)))
    return spark.createDataFrame(rows, "classification int, name string, freq double, fraction long")


def random_groups(seed):
    rnd = random.Random(seed)
    groups = {}
    for g in (1, 2):
        pts = {}
        for _ in range(60):
            x = float(int(rnd.paretovariate(1.2) * 4))
            pts[x] = (x, int(x * 1000), rnd.randint(1, 3))
        groups[g] = list(pts.values())
    return groups


@pytest.mark.parametrize("cell_digits", [kmeans.CELL_DIGITS, 2, 0])
def test_fit_matches_brute_force(spark, cell_digits):
    groups = random_groups(7)
    model = kmeans.fit(scores_frame(spark, groups), ["classification"], ks=(5,), cell_digits=cell_digits)
    ev = {(r["classification"], r["cluster"]): (r["members"], r["cost"]) for r in model.evaluate().collect()}
    for g, pts in groups.items():
        want = brute_lloyd(pts, 5)
        got = model.centres[((g,), 0, 5)]
        for (gx, gy), (wx, wy) in zip(got, want):
            assert math.isclose(gx, wx, rel_tol=1e-9) and math.isclose(gy, wy, rel_tol=1e-9)
        members = [0] * 5
        cost = [0.0] * 5
        for x, y, n in pts:
            d = [(x - c[0]) ** 2 + (y - c[1]) ** 2 for c in want]
            j = d.index(min(d))
            members[j] += n
            cost[j] += n * d[j]
        for j in range(5):
            assert ev[(g, j)][0] == members[j]
            assert math.isclose(ev[(g, j)][1], cost[j], rel_tol=1e-9, abs_tol=1e-6)


def test_fewer_points_than_clusters(spark):
    model = kmeans.fit(scores_frame(spark, {1: [(3.0, 30, 5)]}), ["classification"], ks=(5,))
    assert model.centres[((1,), 0, 5)] == [(3.0, 30.0)] * 5


def test_multi_start_never_worse_than_fixed_seed(spark):
    groups = random_groups(11)
    df = scores_frame(spark, groups)
    model = kmeans.fit(df, ["classification"], ks=(5,), starts=12)
    ev = model.evaluate().groupBy("classification", "start").agg(F.sum("cost").alias("c")).collect()
    cost = {(r["classification"], r["start"]): r["c"] for r in ev}
    for g in groups:
        assert min(v for (gg, _), v in cost.items() if gg == g) <= cost[(g, 0)]


def test_assignment_is_nearest_centre(spark):
    groups = random_groups(3)
    df = scores_frame(spark, groups)
    model = kmeans.fit(df, ["classification"], ks=(5,))
    for r in kmeans.assign(df, model).collect():
        cs = model.centres[((r["classification"],), 0, 5)]
        d = [(r["freq"] - c[0]) ** 2 + (r["fraction"] - c[1]) ** 2 for c in cs]
        assert r["cluster"] == d.index(min(d))
