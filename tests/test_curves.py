"""Curves and densities against pandas, numpy and plain loops over the same tables."""

from statistics import NormalDist

import numpy as np
import pytest
from reelstat.plans.exploration import user_mean_distribution
from reelstat.plans.genres import genre_popularity_curve, genre_stats
from tests.compare import duck


def local_line(x, y, at, span):
    """The tricube-weighted least-squares line through the nearest rows, read at one point."""
    far = np.abs(x - at)
    reach = np.sort(far)[int(span * len(x)) - 1]
    weight = np.where(far < reach, (1 - (far / reach) ** 3) ** 3, 0) if reach else np.zeros(len(x))
    if np.count_nonzero(weight) < 2 or np.ptp(x[weight > 0]) == 0:
        return y[x == at].mean()
    slope, height = np.polyfit(x - at, y, 1, w=np.sqrt(weight))
    return height


def test_user_means_have_a_density_and_a_normal_curve(spark, sf001):
    means = duck(sf001).execute("SELECT avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY user_id").df()["m"].to_numpy()
    rows = user_mean_distribution(spark, sf001).toPandas().sort_values(["kind", "idx"])
    bins, curve = (rows[rows["kind"] == kind] for kind in ("bin", "curve"))
    width = np.ptp(means) / 29
    assert np.diff(bins["x"]) == pytest.approx(width)
    assert bins["n"].sum() == len(means) and (bins["density"] * width).sum() == pytest.approx(1)
    for center, n in zip(bins["x"], bins["n"]):
        inside = np.count_nonzero(np.abs(means - center) < width / 2 - 1e-9)
        assert inside <= n <= np.count_nonzero(np.abs(means - center) < width / 2 + 1e-9)
    normal = NormalDist(means.mean(), means.std(ddof=1))
    assert curve["x"].to_numpy() == pytest.approx(np.linspace(means.min(), means.max(), 101))
    assert curve["density"].to_numpy() == pytest.approx([normal.pdf(x) for x in curve["x"]])


def test_genre_curve_is_a_local_line(spark, sf001):
    stats = genre_stats(spark, sf001).toPandas().query("genre != '(no genres listed)'")
    x, y = stats["n"].to_numpy(float), stats["avg_rating"].to_numpy()
    got = {r["genre"]: r["smooth"] for r in genre_popularity_curve(spark, sf001).collect()}
    assert got == pytest.approx({g: local_line(x, y, at, 0.8) for g, at in zip(stats["genre"], x)}, abs=1e-6)
