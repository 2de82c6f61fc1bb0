"""Drift equals a comparison of all values, whatever their number and ties."""

import numpy as np
import pytest

from redeemkit.operators.distributions import largest_gap
from redeemkit.plans import drift


def plain(train, score):
    """Both means and the largest distance, from the sorted columns."""
    means = [float(np.mean(x)) if len(x) else None for x in (train, score)]
    if not len(train) or not len(score):
        return (*means, None)
    values = np.union1d(train, score)
    below = lambda x: np.searchsorted(np.sort(x), values, side="right") / len(x)
    return (*means, float(np.abs(below(train) - below(score)).max()))


def reported(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def close(got, want):
    return all(a == b if a is None or b is None else a == pytest.approx(b, abs=1e-9) for a, b in zip(got, want, strict=True))


@pytest.mark.parametrize("sizes", [(3000, 2000), (500, 0), (0, 500), (0, 0), (1, 1)])
def test_equals_a_comparison_of_sorted_columns(spark, sizes):
    draw = np.random.default_rng(5)
    columns = {"many": lambda n: draw.normal(size=n), "ties": lambda n: draw.integers(0, 3, n).astype(float), "same": lambda n: np.ones(n),
               "skewed": lambda n: np.where(draw.random(n) < 0.9, 0.0, draw.exponential(size=n))}
    sides = [{c: make(n) for c, make in columns.items()} for n in sizes]
    frames = [spark.createDataFrame([tuple(map(float, r)) for r in zip(*side.values())], ", ".join(f"{c} double" for c in columns)) for side in sides]
    got = reported(drift.drift(*frames, list(columns)))
    assert set(got) == set(columns) and all(close(got[c], plain(sides[0][c], sides[1][c])) for c in columns)
    swapped = reported(drift.drift(frames[1], frames[0], list(columns)))
    doubled = reported(drift.drift(frames[0].union(frames[0]), frames[1], list(columns)))
    assert all(close(swapped[c][2:], got[c][2:]) and close(doubled[c], got[c]) for c in columns)


def test_few_ranges_give_the_same_result(spark):
    draw = np.random.default_rng(6)
    rows = [("x", float(v), int(a), int(b)) for v, a, b in zip(range(500), draw.integers(0, 9, 500), draw.integers(0, 9, 500))]
    counts = spark.createDataFrame(rows, "name string, value double, a long, b long")
    assert len({tuple(round(v, 12) for v in largest_gap(counts, "name", ranges=n).first()[1:]) for n in (2, 7, 64)}) == 1
