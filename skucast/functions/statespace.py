"""Numerical fits of many series at a time, used inside pandas tasks.

Pure NumPy on weekly training histories (tens to a few hundred points each).
Spark partitions the SKUs; every series is fitted for itself, but the steps
through time are taken for a batch of series together.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np


def z_value(confidence: float) -> float:
    """Two-sided normal quantile for a central band of ``confidence``."""
    return NormalDist().inv_cdf(0.5 + confidence / 2.0)


# -- local linear trend (Kalman) ---------------------------------------------------

_GRID = 10.0 ** np.linspace(-5, 2, 15)


# Series that are filtered together; their arrays stay within a core's cache.
_TOGETHER = 32


def _llt_filter(ys: list[np.ndarray], q_level: np.ndarray, q_slope: np.ndarray):
    """Kalman filter of the local linear trend with unit observation variance,
    for series in order of falling length and one row of parameter pairs each
    (or one row for all).  Returns concentrated log-likelihoods and the final
    one-step-ahead state and covariance per series and pair; the covariance has
    one row if the parameters do.  The starting variance suits a series in units
    of its own spread."""
    lengths = np.array([len(y) for y in ys])
    padded = np.zeros((lengths[0], len(ys), 1))
    for i, y in enumerate(ys):
        padded[: len(y), i, 0] = y
    shape, kappa = (len(ys), q_level.shape[1]), 1e6
    a0 = np.repeat(padded[0], shape[1], axis=1)
    a1, sum_log_f, sum_v2f = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    p00, p01, p11 = np.full(q_level.shape, kappa), np.zeros(q_level.shape), np.full(q_level.shape, kappa)
    for t in range(lengths[0]):
        on = slice(int((lengths > t).sum()))  # series that reach this week
        v = padded[t, on] - a0[on]
        c00, c01, c11 = p00[on], p01[on], p11[on]
        f = c00 + 1.0
        if t >= 2:
            sum_log_f[on] += np.log(f)
            sum_v2f[on] += v * v / f
        g0 = c00 / f
        g1 = c01 / f
        a1[on] += g1 * v
        a0[on] = a0[on] + g0 * v + a1[on]
        c00u = c00 - c00 * g0
        c01u = c01 - c00 * g1
        c11u = c11 - c01 * g1
        p00[on] = c00u + 2.0 * c01u + c11u + q_level[on]
        p01[on] = c01u + c11u
        p11[on] = c11u + q_slope[on]
    m = lengths[:, None] - 2
    sigma2 = sum_v2f / m
    with np.errstate(divide="ignore", invalid="ignore"):
        ll = -0.5 * (sum_log_f + m * np.log(sigma2))
    return np.where(np.isfinite(ll), ll, -np.inf), sigma2, a0, a1, p00, p01, p11


def fit_local_linear_trends(series: list[np.ndarray], horizon: int, confidence: float) -> list[tuple | None]:
    """Maximum-likelihood local linear trend forecast of every series.

    The observation variance is concentrated out; the level and slope
    variance ratios are searched on a log grid, then on a finer grid around
    the best pair.  Gives (mean, lower, upper) arrays, or None where the fit
    fails.  A constant series forecasts itself with a zero-width band.
    """
    out: list[tuple | None] = [None] * len(series)
    moving = []
    for i, y in enumerate(series):
        if len(y) < 3 or not np.all(np.isfinite(y)):
            continue
        if np.ptp(y) == 0:
            mean = np.full(horizon, float(y[-1]))
            out[i] = mean, mean.copy(), mean.copy()
        else:
            moving.append(i)
    moving.sort(key=lambda i: -len(series[i]))
    for at in range(0, len(moving), _TOGETHER):
        own = moving[at: at + _TOGETHER]
        for i, result in zip(own, _trends_together([np.asarray(series[i], dtype=float) for i in own], horizon, confidence)):
            out[i] = result
    return out


def _trends_together(ys: list[np.ndarray], horizon: int, confidence: float) -> list[tuple | None]:
    center, spread = (np.array([f(y) for y in ys])[:, None] for f in (np.mean, np.std))
    ys = [(y - m) / s for y, m, s in zip(ys, center, spread)]
    ql, qs = (grid.reshape(1, -1) for grid in np.meshgrid(_GRID, _GRID, indexing="ij"))
    ll, *_ = _llt_filter(ys, ql, qs)
    usable, best = np.isfinite(ll).any(axis=1), ll.argmax(axis=1)
    step = np.linspace(-0.5, 0.5, 11)
    ql2 = np.repeat(10.0 ** (np.log10(ql[0, best])[:, None] + step), len(step), axis=1)
    qs2 = np.tile(10.0 ** (np.log10(qs[0, best])[:, None] + step), len(step))
    ll2, *state = _llt_filter(ys, ql2, qs2)
    usable &= np.isfinite(ll2).any(axis=1)
    at = ll2.argmax(axis=1)[:, None]
    s2, lev, slope, p00, p01, p11, q0, q1 = (np.take_along_axis(a, at, 1)[:, 0] for a in (*state, ql2, qs2))
    mean = lev[:, None] + np.arange(horizon) * slope[:, None]
    sd = np.empty((len(ys), horizon))
    for h in range(horizon):
        sd[:, h] = np.sqrt(np.maximum(s2 * (p00 + 1.0), 0.0))
        p00, p01, p11 = (p00 + p01) + (p01 + p11) + q0, p01 + p11, p11 + q1
    usable &= np.isfinite(mean).all(axis=1) & np.isfinite(sd).all(axis=1)
    mean, sd, z = center + spread * mean, spread * sd, z_value(confidence)
    return [(m, m - z * s, m + z * s) if fine else None for fine, m, s in zip(usable, mean, sd)]


def fit_local_linear_trend(y: np.ndarray, horizon: int, confidence: float):
    """:func:`fit_local_linear_trends` for one series."""
    return fit_local_linear_trends([np.asarray(y, dtype=float)], horizon, confidence)[0]


# -- automatic ARIMA ---------------------------------------------------------------

# 5% critical value of the KPSS level-stationarity test.
KPSS_CRITICAL_5PCT = 0.463


def kpss_statistic(x: np.ndarray) -> float:
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.floor(3.0 * np.sqrt(n) / 13.0))
    gamma0 = float(e @ e) / n
    lrv = gamma0
    for j in range(1, lags + 1):
        lrv += 2.0 * (1.0 - j / (lags + 1.0)) * float(e[j:] @ e[:-j]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def choose_differencing(y: np.ndarray, max_d: int = 2) -> int:
    d = 0
    x = y
    while d < max_d and len(x) > 8 and np.ptp(x) > 0 and kpss_statistic(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - i: len(x) - i] for i in range(1, lags + 1)]) if lags else np.empty(
        (len(x) - start, 0))


def _stable(coefs: np.ndarray) -> np.ndarray:
    """For each row, whether 1 - c1 z - c2 z^2 - ... has all its roots outside the unit circle."""
    k = coefs.shape[1]
    if not k:
        return np.ones(len(coefs), bool)
    companion = np.zeros((len(coefs), k, k))
    companion[:, 0] = coefs
    companion[:, np.arange(1, k), np.arange(k - 1)] = 1.0
    return np.abs(np.linalg.eigvals(companion)).max(axis=1) < 1.0 / (1.0 + 1e-6)


def _arma_estimates(x: np.ndarray, max_order: int, d: int) -> list[tuple[float, np.ndarray, np.ndarray, int]]:
    """Hannan-Rissanen estimates (constant, AR and MA coefficients, number of parameters) of all orders."""
    n, found = len(x), []
    ar_lags = min(10, n // 4)
    lagged = np.zeros((n, 1 + 2 * max_order))  # ones, earlier values, earlier errors of a long autoregression
    lagged[:, 0] = 1.0
    for i in range(1, min(max_order, n - 1) + 1):
        lagged[i:, i] = x[:-i]
    errors = None
    for p in range(max_order + 1):
        for q in range(max_order + 1 - p):
            start = max(p, q) + (ar_lags if q else 0)
            if n - start < p + q + 3:
                continue
            if q and errors is None:
                X = np.column_stack([np.ones(n - ar_lags), _lagmat(x, ar_lags, ar_lags)])
                errors = np.zeros(n)
                errors[ar_lags:] = x[ar_lags:] - X @ np.linalg.lstsq(X, x[ar_lags:], rcond=None)[0]
                for i in range(1, min(max_order, n - 1) + 1):
                    lagged[i:, max_order + i] = errors[:-i]
            for off in ((1, 0) if d < 2 else (0,)):
                columns = [*range(1 - off, 1 + p), *range(max_order + 1, max_order + 1 + q)]
                b = np.linalg.lstsq(lagged[start:, columns], x[start:], rcond=None)[0] if columns else np.empty(0)
                found.append((float(b[0]) if off else 0.0, b[off: off + p], b[off + p:], p + q + off + 1))
    return found


def _css_residuals(xs: list[np.ndarray], c: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional residuals, one row for each series and its coefficients; a row counts up to its series' length."""
    n, k = max(map(len, xs)), phi.shape[1]
    x, e = np.zeros((k + n, len(xs))), np.zeros((k + n, len(xs)))
    for i, own in enumerate(xs):
        x[k: k + len(own), i] = own
    expected = np.repeat(c[None], n, axis=0)
    for i in range(k):
        expected += phi[:, i] * x[k - 1 - i: k - 1 - i + n]
    for t in range(n):
        for j in range(k):
            expected[t] += theta[:, j] * e[k + t - 1 - j]
        e[k + t] = x[k + t] - expected[t]
    return np.ascontiguousarray(e[k:].T)


def fit_auto_arimas(series: list[np.ndarray], horizon: int, confidence: float, max_order: int = 3,
                    min_weeks: int = 8) -> list[tuple | None]:
    """Automatic-order ARIMA forecast of every series: d by KPSS, p + q <= ``max_order`` by AIC.

    Falls back to the mean model when no ARMA fit is usable: for series of
    fewer than ``min_weeks`` points or without variation.  Gives (mean, lower,
    upper) arrays, or None for a series that is empty, not finite or can't be fitted.
    """
    out: list[tuple | None] = []
    for at in range(0, len(series), _TOGETHER):
        out += _arimas_together([np.asarray(y, dtype=float) for y in series[at: at + _TOGETHER]], horizon, z_value(confidence), max_order, min_weeks)
    return out


def _arimas_together(ys: list[np.ndarray], horizon: int, z: float, max_order: int, min_weeks: int) -> list[tuple | None]:
    out = [_mean_model(y, horizon, z) if len(y) and np.all(np.isfinite(y)) else None for y in ys]
    fits = []
    for i, y in enumerate(ys):
        if out[i] is None or len(y) < min_weeks or np.ptp(y) == 0:
            continue
        d = choose_differencing(y)
        x = np.diff(y, d) if d else y
        try:
            fits += [(i, d, x, *found) for found in _arma_estimates(x, max_order, d)]
        except np.linalg.LinAlgError:
            out[i] = None
    fits = [fit for fit in fits if np.isfinite([fit[3], *fit[4], *fit[5]]).all()]
    if not fits:
        return out
    c = np.array([fit[3] for fit in fits])
    phi, theta = np.zeros((len(fits), max_order)), np.zeros((len(fits), max_order))
    for row, fit in enumerate(fits):
        phi[row, : len(fit[4])], theta[row, : len(fit[5])] = fit[4], fit[5]
    kept = np.flatnonzero(_stable(phi) & _stable(-theta))
    if not len(kept):
        return out
    residuals = _css_residuals([fits[k][2] for k in kept], c[kept], phi[kept], theta[kept])
    best: dict[int, tuple] = {}
    for k, e in zip(kept, residuals):
        i, d, x, *coefs, n_parameters = fits[k]
        resid = e[max_order: len(x)]  # orders are compared on the same weeks
        sigma2 = float(resid @ resid) / len(resid) if len(resid) >= 2 else 0.0
        if np.isfinite(sigma2) and sigma2 > 0:
            aic = len(resid) * np.log(sigma2) + 2 * n_parameters
            if i not in best or aic < best[i][0]:
                best[i] = aic, d, x, *coefs, e[: len(x)], sigma2
    for i, (_, *fit) in best.items():
        out[i] = _arima_forecast(ys[i], *fit, horizon, z) or out[i]
    return out


def _mean_model(y: np.ndarray, horizon: int, z: float) -> tuple:
    mean, s = np.full(horizon, float(y.mean())), float(y.std(ddof=1)) if len(y) > 1 else 0.0
    return mean, mean - z * s, mean + z * s


def _arima_forecast(y: np.ndarray, d: int, x: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray, e: np.ndarray,
                    sigma2: float, horizon: int, z: float) -> tuple | None:
    """Forecast and band of one fitted model, or None if they are not finite."""
    p, q = len(phi), len(theta)
    xs = x.tolist()
    es = e.tolist() + [0.0] * horizon
    fx = []
    for h in range(horizon):
        t = len(x) + h
        pred = c
        for i in range(p):
            pred += phi[i] * xs[t - 1 - i]
        for j in range(q):
            pred += theta[j] * es[t - 1 - j]
        xs.append(pred)
        fx.append(pred)
    fc = np.array(fx)
    for level in range(d, 0, -1):
        base = np.diff(y, level - 1)[-1] if level - 1 else y[-1]
        fc = base + np.cumsum(fc)
    ar_full = np.r_[1.0, -phi]
    for _ in range(d):
        ar_full = np.convolve(ar_full, [1.0, -1.0])
    phi_star = -ar_full[1:]
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        val = theta[j - 1] if j - 1 < q else 0.0
        for i in range(1, min(j, len(phi_star)) + 1):
            val += phi_star[i - 1] * psi[j - i]
        psi[j] = val
    sd = np.sqrt(sigma2 * np.cumsum(psi * psi))
    if not (np.all(np.isfinite(fc)) and np.all(np.isfinite(sd))):
        return None
    return fc, fc - z * sd, fc + z * sd


def fit_auto_arima(y: np.ndarray, horizon: int, confidence: float, max_order: int = 3, min_weeks: int = 8):
    """:func:`fit_auto_arimas` for one series."""
    return fit_auto_arimas([y], horizon, confidence, max_order, min_weeks)[0]


# -- pretrained predictor --------------------------------------------------------

class ExpSmoothingPredictor:
    """A fixed-parameter (pretrained) simple exponential smoothing predictor.

    It has no per-series fit: every history is smoothed with the same
    ``alpha`` and the band comes from the one-step errors of that smoothing.
    Any object with the same ``predict(histories, horizon, confidence)``
    method can replace it.
    """

    def __init__(self, alpha: float = 0.3):
        self.alpha = alpha

    def predict(self, histories: list[np.ndarray], horizon: int, confidence: float):
        z = z_value(confidence)
        out = []
        for y in histories:
            y = np.asarray(y, dtype=float)
            level = y[0]
            errs = []
            for v in y[1:]:
                errs.append(v - level)
                level = level + self.alpha * (v - level)
            s = float(np.sqrt(np.mean(np.square(errs)))) if errs else 0.0
            h = np.arange(1, horizon + 1)
            sd = s * np.sqrt(1.0 + (h - 1) * self.alpha**2)
            mean = np.full(horizon, level)
            out.append((mean, mean - z * sd, mean + z * sd))
        return out
