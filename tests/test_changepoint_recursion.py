"""The pooled change-point recursion against sums over all segments."""

import math

import numpy as np
import pytest

from nocturne.operators import changepoint_model as model

MIN_SEP = 10


def _every_segment(z, w, sigma2):
    """Probability of a change at each position, and the log evidence, from all pairs of borders."""
    size = len(z)
    u = np.arange(size) / MIN_SEP
    sums = np.zeros((5, size + 1))
    sums[:, 1:] = np.cumsum([w, w * u, w * u * u, w * z, w * u * z], axis=1)
    change = math.log(model.CHANGE / (1 - model.CHANGE))
    fits = {(a, b): float(model._segments(sums[:, b] - sums[:, a], a / MIN_SEP, sigma2, 1)[0])
            for a in range(size) for b in range(min(a + MIN_SEP, size), size + 1) if b - a >= MIN_SEP or (a, b) == (0, size)}
    before, after = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
    before[0] = after[size] = 0.0
    for a, b in sorted(fits, key=lambda s: s[1]):
        before[b] = np.logaddexp(before[b], before[a] + fits[a, b] + change * (b < size))
    for a, b in sorted(fits, key=lambda s: -s[0]):
        after[a] = np.logaddexp(after[a], fits[a, b] + after[b] + change * (b < size))
    with np.errstate(invalid="ignore"):
        occ = np.exp(before[:size] + after[:size] - before[size])
    occ[0] = 0.0
    return occ, before[size]


@pytest.mark.parametrize("kind", ["flat", "steps", "smooth", "slope", "gaps"])
@pytest.mark.parametrize("size", [8, 19, 20, 57, 330])
def test_probabilities_stay_within_the_stated_bound(kind, size):
    dice = np.random.default_rng(size)
    z = dice.normal(size=size)
    w = np.ones(size)
    if kind == "steps":
        z[size // 3:] += 2
        z[size // 2:] -= 1
    elif kind == "smooth":
        z = np.convolve(z, np.ones(7) / 7, "same")
    elif kind == "slope":
        z += 5 * np.abs(np.linspace(-1, 1, size))
    elif kind == "gaps":
        w = (dice.random(size) > 0.4).astype(float)
        z = z * w
    _, occ, total = model._trend_posterior(z, w, 0.8, MIN_SEP, 1)
    want, evidence = _every_segment(z, w, 0.8)
    assert np.abs(occ - want).max() < 0.005
    assert total == pytest.approx(evidence, abs=0.05)


def test_long_series_meet_few_borders(monkeypatch):
    kept, pool = [], model._pool
    monkeypatch.setattr(model, "_pool", lambda *args: kept.append(pool(*args)) or kept[-1])
    z = np.random.default_rng(1).normal(size=6000)
    z[2500:] -= 2
    _, occ, _ = model._trend_posterior(z, np.ones(6000), 1.0, MIN_SEP, 1)
    assert abs(int(occ.argmax()) - 2500) <= 3
    assert np.mean([len(at) for at, _ in kept]) < 400
