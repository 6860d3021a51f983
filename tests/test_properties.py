"""Property-based checks of the driver-side and in-task rules."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tierwise.operators.kmeans import _Cells, seed_position
from tierwise.operators.scoring import MIN_MEMBERS, subject_status


@given(st.integers(1, 10**7), st.integers(2, 8), st.integers(0, 11))
def test_seed_positions_are_valid(d, k, start):
    pos = [seed_position(start, j, k, d) for j in range(k)]
    assert all(0 <= p < d for p in pos)
    assert pos == sorted(pos)
    if start == 0:
        assert pos == [((2 * j + 1) * d) // (2 * k) for j in range(k)]


@given(
    st.integers(0, 5),
    st.one_of(st.none(), st.floats(-10, 10, allow_nan=False)),
    st.integers(0, 10),
    st.booleans(),
)
def test_status_order(rows, total, members, null_weight):
    status = subject_status(rows, total, members, 1.0, null_weight)
    if rows == 0:
        assert status == "empty"
    elif null_weight:
        assert status == "null_weight"
    elif total == 0:
        assert status == "zero_total"
    elif members < MIN_MEMBERS:
        assert status == "too_few_members"
    else:
        assert status == "ok"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 4)), min_size=1, max_size=60, unique_by=lambda t: t[0]),
       st.integers(2, 6))
def test_converged_centres_are_cluster_means(points, k):
    pts = sorted(points)
    x = np.array([float(p[0]) for p in pts])
    y = x * 3.0
    n = np.array([float(p[1]) for p in pts])
    # Every point is a cell of its own.
    cells = pd.DataFrame({"n": n, "x0": x, "x1": x, "y0": y, "y1": y, "sx": n * x, "sy": n * y})
    cells = cells.assign(squares=n * (x * x + y * y), points=1, edge=x)
    cx, cy, _, _, rounds = _Cells(cells).fit(0, k, 300)
    if rounds < 300:
        dist = (x[:, None] - cx[None, :]) ** 2 + (y[:, None] - cy[None, :]) ** 2
        j = np.argmin(dist, axis=1)
        for c in range(k):
            mask = j == c
            if mask.any():
                assert np.isclose(cx[c], (n[mask] * x[mask]).sum() / n[mask].sum())
                assert np.isclose(cy[c], (n[mask] * y[mask]).sum() / n[mask].sum())
