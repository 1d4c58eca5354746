"""Target-history features of the next row of one series, from its past values.

The recursive forecast appends one value per day and needs that day's lags,
rolling statistics and exponential means. This computes them from the
series with the same definitions as the Spark window version in
``shopcast.plans.features.target_history`` (offsets count rows; rolling
windows and exponential means look at earlier rows only).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LAGS = (1, 7, 14, 28, 30, 91, 365)
LOG_LAGS = (1, 7, 28, 91, 365)
ROLL_WINDOWS = (7, 14, 30, 91)
YEAR_ROWS = 366
RATIO_EPS = 1e-9


def _log1p(x: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(x > -1.0, np.log1p(np.where(x > -1.0, x, 0.0)), np.nan)


def _back(x: np.ndarray, n: int) -> float:
    return float(x[len(x) - n]) if len(x) >= n else float("nan")


def _mean(window: np.ndarray) -> float:
    w = window[~np.isnan(window)]
    return float(w.mean()) if len(w) else float("nan")


def _std(window: np.ndarray) -> float:
    w = window[~np.isnan(window)]
    return float(w.std(ddof=1)) if len(w) >= 2 else 0.0


def ewm_last(x: np.ndarray, span: int) -> float:
    """Exponential mean of all values, seeded with the first."""
    alpha = 2.0 / (span + 1.0)
    if len(x) and not np.isnan(x).any():
        # Without gaps the recursion is a fixed weighting of the values: the
        # first value keeps (1 - a)^(k - 1), value j gets a (1 - a)^(k - 1 - j).
        k = len(x)
        powers = (1.0 - alpha) ** np.arange(k - 1, -1, -1, dtype=float)
        weights = alpha * powers
        weights[0] = powers[0]
        return float(np.dot(weights, x))
    e = float("nan")
    last = None
    for i, v in enumerate(x):
        if np.isnan(v):
            continue
        if last is None:
            e = float(v)
        else:
            decay = (1.0 - alpha) ** (i - last)
            e = (decay * e + alpha * v) / (decay + alpha)
        last = i
    return e


def next_row_features(values: np.ndarray, target: str) -> dict[str, float]:
    """Features of the row after ``values`` (oldest first) for one target."""
    x = np.asarray(values, dtype=float)
    lx = _log1p(x)
    out: dict[str, float] = {}
    for n in LAGS:
        out[f"{target}_lag{n}"] = _back(x, n)
    for n in LOG_LAGS:
        out[f"log_{target}_lag{n}"] = _back(lx, n)
    out[f"{target}_yoy_log_diff"] = _back(lx, 1) - _back(lx, YEAR_ROWS)
    for n in ROLL_WINDOWS:
        out[f"{target}_roll_mean_{n}"] = _mean(x[-n:]) if len(x) else float("nan")
        out[f"{target}_roll_std_{n}"] = _std(x[-n:]) if len(x) else 0.0
        out[f"log_{target}_roll_mean_{n}"] = _mean(lx[-n:]) if len(x) else float("nan")
    out[f"{target}_ewm7"] = ewm_last(x, 7)
    out[f"{target}_ewm30"] = ewm_last(x, 30)
    out[f"log_{target}_ewm30"] = ewm_last(lx, 30)
    out[f"{target}_yoy_ratio"] = _back(x, 1) / (_back(x, YEAR_ROWS) + RATIO_EPS)
    return out


def next_row_history(hist: dict[str, np.ndarray], targets: Sequence[str]) -> dict[str, float]:
    """All target-history features of the next row, including the cost share."""
    out: dict[str, float] = {}
    for t in targets:
        out.update(next_row_features(hist[t], t))
    if "revenue" in hist and "cogs" in hist:
        out["margin_ratio_lag1"] = _back(hist["cogs"], 1) / (_back(hist["revenue"], 1) + RATIO_EPS)
    return out
