"""Bayesian piecewise-trend decomposition of one series (a NumPy kernel).

The trend is a sequence of segments, each at least ``min_sep`` positions long
unless it is the whole series, and each either constant or linear (order up to
``max_order``). Given the segmentation, each segment's coefficients have a
Gaussian prior and the noise variance is estimated robustly once per series,
so a segment's evidence is closed-form in five running sums. Forward and
backward recursions (Fearnhead 2006) then give, without sampling:

* the probability that a new segment starts at each position (``cp_occ``);
* the posterior mean trend, averaged over all segmentations and orders;
* the model evidence.

Every position starts a new segment with the same prior probability, so series
of any length may hold any number of change points. Missing values get zero
weight. With ``period`` set, a harmonic season is fitted by least squares and
alternated with the trend fit.

Candidates are all positions where ``cp_occ`` is highest among the positions
less than ``min_sep`` away, strongest first, reported as 1-based positions (the
first position of the new segment). ``slope`` is the first
difference of the posterior mean trend (0 at the start): a pure step down has a
flat slope within each segment, so the within-segment slope would hide the
very drop the analysis looks for.

Segments are visited one end at a time. Distant borders of little weight are pooled (see ``_pool``), so
each position meets O(log T) borders instead of all T: a series takes O(T log T) time
and O(T) memory. Pooling moves a probability of change by less than 0.005 (tested against the full sums). Series of
one length are fitted side by side inside a Spark task, as most of the time would otherwise go into many
operations on short arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Prior probability that a new segment starts at a position: about one a year of daily values.
CHANGE = 1 / 365
# Prior deviations of a segment's level, and of its slope over ``min_sep`` positions, in
# deviations of the series.
LEVEL, RATE = 3.0, 3.0
# Borders are pooled from a distance of NEAR on, if they have less than HEAVY of the best border's weight.
NEAR, HEAVY, CELLS = 64, 1e-3, 32


@dataclass
class Fit:
    trend: np.ndarray
    slope: np.ndarray
    fitted: np.ndarray
    season: np.ndarray
    cp_occ: np.ndarray
    candidates: np.ndarray
    r2: float
    rmse: float
    mape: float
    log_evidence: float


def _noise_variance(z: np.ndarray, ok: np.ndarray, width: int) -> float:
    """Robust residual variance around a moving median, inflated for the lag-1
    autocorrelation that smoothing leaves in the residuals."""
    idx = np.flatnonzero(ok)
    zs = z[idx]
    if zs.size < 3:
        return 1.0
    half = max(1, width // 2)
    med = np.empty_like(zs)
    full = 2 * half + 1
    if zs.size >= full:
        # Whole windows at once; only the ones at the two ends loop.
        med[half: zs.size - half] = np.median(np.lib.stride_tricks.sliding_window_view(zs, full), axis=1)
        edges = list(range(half)) + list(range(zs.size - half, zs.size))
    else:
        edges = range(zs.size)
    for k in edges:
        # Windows stay centred at the ends, where a slope would otherwise count as noise.
        reach = min(half, k, zs.size - 1 - k)
        med[k] = np.partition(zs[k - reach: k + reach + 1], reach)[reach]
    r = zs - med
    mad = np.median(np.abs(r - np.median(r)))
    sigma = 1.4826 * mad
    if not np.isfinite(sigma) or sigma <= 1e-6:
        sigma = max(np.std(r), 1e-3)
    rho = 0.0
    if r.size > 3 and np.std(r) > 0:
        rho = float(np.corrcoef(r[:-1], r[1:])[0, 1])
        rho = min(max(rho if np.isfinite(rho) else 0.0, 0.0), 0.9)
    return float(sigma ** 2 * (1 + rho) / (1 - rho))


def _segments(sums: np.ndarray, start: np.ndarray, sigma2: float, max_order: int, lines: bool = True):
    """Log evidence, level at time 0 and slope of segments, from their sums and start times.

    ``sums`` holds, per segment, the sums of weight, time, squared time, value and
    time times value; the evidence is averaged over a constant and a linear trend.
    Without ``lines`` only the evidence is worked out.
    """
    n, su, suu, sz, suz = sums
    # All is in units of sigma2. The slope is fitted to what the level leaves.
    a11 = n + sigma2 / LEVEL ** 2
    level = sz / a11
    flat = sz * level
    if max_order < 1:
        return 0.5 * (flat / sigma2 - np.log(a11 * LEVEL ** 2 / sigma2)), level, np.zeros_like(level)
    # Time counts from each segment's start, so that levels are start levels.
    st = su - start * n
    middle = st / a11
    spread = suu - start * (su + st) - middle * st + sigma2 / RATE ** 2
    left = suz - start * sz - middle * sz
    rate = left / spread
    left *= rate
    # A slope never fits worse than none, so this exponential cannot overflow; one that vanishes
    # anyway would take several times as long.
    both = np.exp(np.maximum(left * (-0.5 / sigma2), -200.0))
    sloped = np.sqrt(sigma2 / RATE ** 2 / spread)
    both += sloped
    evidence = 0.5 * ((flat + left) / sigma2 + np.log(both * both / a11 * (sigma2 / (4 * LEVEL ** 2))))
    if not lines:
        return evidence, None, None
    rate *= sloped / both
    return evidence, level - rate * (middle + start), rate


def _pool(at: np.ndarray, mass: np.ndarray, evidence: np.ndarray, length: np.ndarray, row: np.ndarray):
    """Let one of several neighbouring borders stand for all, where none of them matters much.

    ``mass`` is what each border brings to the segments that begin or end there. Borders near the
    current position, and those with more than HEAVY of the best one's weight, stay
    alone. The others share cells that grow with the distance, CELLS each time it doubles. The
    heaviest border of a cell takes over the weight of all. ``row`` tells the series of each border.
    """
    weight = mass + evidence
    best = np.maximum.reduceat(weight, _firsts(row))
    shared = (length >= NEAR) & (weight <= best[row] + math.log(HEAVY))
    some = np.flatnonzero(shared)
    if some.size == 0:
        return at, mass
    heavy = weight[some]
    cell = row[some] * 4096 + np.floor(CELLS * np.log2(length[some]))
    order = np.lexsort((-heavy, cell))
    first = _firsts(cell[order])
    kept = some[order[first]]
    pooled = np.logaddexp.reduceat(heavy[order], first) - evidence[kept]
    alone = ~shared
    return np.concatenate((at[alone], at[kept])), np.concatenate((mass[alone], pooled))


def _firsts(group: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    new = np.ones(group.size, dtype=bool)
    np.not_equal(group[1:], group[:-1], out=new[1:])
    return np.flatnonzero(new)


def _shares(evidence: np.ndarray, row: np.ndarray, first: np.ndarray):
    """Share of each border in the sum over its series, and the logarithm of that sum."""
    top = np.maximum.reduceat(evidence, first)
    share = np.exp(np.maximum(evidence - top[row], -200.0))
    total = np.add.reduceat(share, first)
    return share, total, top + np.log(total)


def _trend_posteriors(z, w, sigma2, min_sep, max_order):
    """Posterior mean trend, probability of a change at each position, log evidence: one series a row.

    The open borders of all series lie side by side in flat arrays, each numbered by series and position.
    """
    rows, T = z.shape
    span = T + 1
    time = np.arange(span) / min_sep
    u = time[:T]
    sums = np.zeros((5, rows, span))
    np.cumsum(np.stack([w, w * u, w * u * u, w * z, w * u * z]), axis=2, out=sums[:, :, 1:])
    flat = sums.reshape(5, -1)
    each = sums.transpose(2, 0, 1).copy()
    change = math.log(CHANGE / (1 - CHANGE))
    origin = np.arange(rows)[:, None] * span

    def opened(at, mass, new, weight):
        at = np.concatenate((at, (origin + new).ravel()))
        order = np.argsort(at)
        at, mass = at[order], np.concatenate((mass, weight[:, new].ravel()))[order]
        row, pos = np.divmod(at, span)
        return at, mass, row, pos, _firsts(row)

    # before[i]: everything up to i, with a new segment starting there. The next min_sep positions
    # can only end segments that started before all of them, so their borders are pooled together.
    before = np.full((rows, span), -np.inf)
    before[:, 0] = 0.0
    at, mass = origin[:, 0], np.zeros(rows)
    for j in range(min(min_sep, T), span, min_sep):
        ends = range(j, min(j + min_sep, span))
        at, mass, row, pos, first = opened(at, mass, np.arange(max(j - min_sep, 1), max(ends[-1] - min_sep + 1, 1)), before)
        starts, start, noise = flat[:, at], time[pos], sigma2[row]
        inside = np.empty_like(starts)
        for end in ends:
            each[end].take(row, axis=1, out=inside, mode="clip")
            inside -= starts
            evidence, _, _ = _segments(inside, start, noise, max_order, lines=False)
            weight = np.where(pos <= max(end - min_sep, 0), evidence + mass, -np.inf)
            before[:, end] = _shares(weight, row, first)[2] + change
        at, mass = _pool(at, mass, evidence, end - pos, row)
    before[:, T] -= change
    total = before[:, T]

    # after[i]: everything from i on, the change at i included. Each segment adds its line
    # from its start to its end.
    after = np.full((rows, span), -np.inf)
    after[:, T] = 0.0
    level, rate = np.zeros((rows, span)), np.zeros((rows, span))
    at, mass = origin[:, 0] + T, np.zeros(rows)
    for i in range(max(T - min_sep, 0), -1, -min_sep):
        starts = range(i, max(i - min_sep, -1), -1)
        at, mass, row, pos, first = opened(at, mass, np.arange(starts[-1] + min_sep, min(i + min_sep + 1, T - min_sep + 1)), after)
        ends, noise = flat[:, at], sigma2[row]
        inside = np.empty_like(ends)
        gone = np.zeros((2, at.size))
        for start in starts:
            each[start].take(row, axis=1, out=inside, mode="clip")
            np.subtract(ends, inside, out=inside)
            evidence, *lines = _segments(inside, time[start], noise, max_order)
            weight = np.where(pos >= min(start + min_sep, T), evidence + mass, -np.inf)
            share, whole, onward = _shares(weight, row, first)
            after[:, start] = onward + change
            share *= (np.exp(before[:, start] + onward - total) / whole)[row]
            for line, part, end in zip((level, rate), lines, gone):
                part *= share
                line[:, start] += np.add.reduceat(part, first)
                end += part
        level.reshape(-1)[at] -= gone[0]
        rate.reshape(-1)[at] -= gone[1]
        at, mass = _pool(at, mass, evidence, pos - start, row)
    with np.errstate(under="ignore"):
        cp_occ = np.clip(np.exp(before[:, :T] + after[:, :T] - change - total[:, None]), 0.0, 1.0)
    cp_occ[:, 0] = 0.0
    return np.cumsum(level, axis=1)[:, :T] + u * np.cumsum(rate, axis=1)[:, :T], cp_occ, total


def _trend_posterior(z, w, sigma2, min_sep, max_order):
    """``_trend_posteriors`` of a single series."""
    found = _trend_posteriors(z[None], w[None], np.array([sigma2]), min_sep, max_order)
    return tuple(part[0] for part in found)


def _candidates(cp_occ: np.ndarray, min_sep: int) -> np.ndarray:
    """1-based positions of all peaks, strongest first; of equal neighbours the first."""
    padded = np.pad(cp_occ, min_sep - 1)
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * min_sep - 1)
    peaks = np.flatnonzero((cp_occ > 0) & (around.argmax(axis=1) == min_sep - 1))
    return peaks[np.argsort(-cp_occ[peaks], kind="stable")] + 1.0


def _harmonics(T: int, period: float, order: int) -> np.ndarray:
    t = np.arange(T, dtype=float)
    cols = []
    for k in range(1, order + 1):
        cols += [np.sin(2 * np.pi * k * t / period), np.cos(2 * np.pi * k * t / period)]
    return np.stack(cols, axis=1)


def decompose_all(series: np.ndarray, min_sep: int = 10, max_order: int = 1, period: float | None = None,
                  harmonics: int = 2, iterations: int = 3) -> list[Fit]:
    """Decompose several series of one length, one a row; each needs a value, NaN stands for missing ones."""
    rows, T = series.shape
    ok = np.isfinite(series)
    mu = np.array([y[there].mean() for y, there in zip(series, ok)])
    sd = np.array([y[there].std() for y, there in zip(series, ok)])
    trend, season = np.repeat(mu[:, None], T, axis=1), np.zeros((rows, T))
    cp_occ, log_ev = np.zeros((rows, T)), np.zeros(rows)
    vary = np.flatnonzero(sd > 0)
    if vary.size:
        there, scale = ok[vary], sd[vary, None]
        z = np.where(there, (series[vary] - mu[vary, None]) / scale, 0.0)
        sigma2 = np.array([_noise_variance(*one, 2 * min_sep + 1) for one in zip(z, there)])
        H = _harmonics(T, period, harmonics) if period else None
        s = np.zeros(z.shape)
        for _ in range(iterations if H is not None else 1):
            trend_z, cp_occ[vary], log_ev[vary] = _trend_posteriors(
                np.where(there, z - s, 0.0), there.astype(float), sigma2, min_sep, max_order)
            if H is None:
                break
            for k, seen in enumerate(there):
                coef, *_ = np.linalg.lstsq(H[seen], (z[k] - trend_z[k])[seen], rcond=None)
                s[k] = H @ coef
        trend[vary] += scale * trend_z
        season[vary] = scale * s
    return [_fit(*one, min_sep) for one in zip(series, ok, mu, trend, season, cp_occ, log_ev)]


def _fit(y, ok, mu, trend, season, cp_occ, log_ev, min_sep) -> Fit:
    fitted = trend + season
    slope = np.diff(trend, prepend=trend[0])
    resid = (y - fitted)[ok]
    rmse = float(np.sqrt(np.mean(resid ** 2)))
    ss_tot = float(np.sum((y[ok] - mu) ** 2))
    r2 = float(1 - np.sum(resid ** 2) / ss_tot) if ss_tot > 0 else float("nan")
    nz = ok & (y != 0)
    mape = float(np.mean(np.abs((y - fitted)[nz] / y[nz]))) if nz.any() else float("nan")
    return Fit(trend, slope, fitted, season, cp_occ, _candidates(cp_occ, min_sep),
               r2, rmse, mape, float(log_ev))


def decompose(values, **params) -> Fit:
    """Decompose one series (NaN or None for missing values); ``params`` as for ``decompose_all``."""
    y = np.asarray([np.nan if v is None else v for v in values], dtype=float)
    if not np.isfinite(y).any():
        raise ValueError("series has no values")
    return decompose_all(y[None], **params)[0]
