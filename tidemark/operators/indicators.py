"""Technical indicators over each stock's daily history.

Series are one stock's ``adjust_type = 0`` rows ordered by trade_dt and
numbered from 0; warm-up rows are NULL.

* Moving average, CCI and percentile rank are plain window expressions and
  stay in the JVM. CCI is computed on exact decimals: with ``s = high + low +
  close`` the index is ``14 (14 s_t - S) / (0.015 sum |14 s_i - S|)`` where
  ``S`` is the 14-row sum, so a flat window gives exactly 0.
* Recursive indicators (EMA, MACD, Wilder RSI and ATR, mean-seeded MACD)
  run in one ``applyInPandas`` pass per stock. A group is one stock's
  history, which the calendar bounds (about 250 rows a year) however many
  stocks there are, so no group grows with the data set.
* Indicators recomputed on a trailing slice (the strategies look back 250,
  50 or 20 bars) are vectorised over all slice ends at once: a slice that
  starts at row 0 equals the full-history prefix, and the others are rows of
  a sliding-window matrix recursed column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ----------------------------------------------------------------------------
# Kernels on one series (1-D) or on a matrix of slices (2-D, one slice per row)
# ----------------------------------------------------------------------------


def smoothed(seed: np.ndarray, steps: np.ndarray, weight: float) -> np.ndarray:
    """Per row: the seed, then each step mixed in as v = weight * step + (1 - weight) * v.

    A single long series runs in pandas' compiled loop; many short slices are
    carried forward together, one column at a time.
    """
    if len(steps) == 1:
        series = pd.Series(np.concatenate([seed, steps[0]]))
        return series.ewm(alpha=weight, adjust=False).mean().to_numpy().reshape(1, -1)
    out = np.empty((len(steps), steps.shape[1] + 1))
    out[:, 0] = seed
    for t in range(steps.shape[1]):
        out[:, t + 1] = weight * steps[:, t] + (1 - weight) * out[:, t]
    return out


def ema(x: np.ndarray, span: int) -> np.ndarray:
    """EMA seeded with the first value: e0 = x0, e_t = a x_t + (1 - a) e_(t-1), a = 2/(span+1)."""
    return pd.Series(np.asarray(x, dtype=float)).ewm(span=span, adjust=False).mean().to_numpy()


def macd(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """DIF = EMA12 - EMA26, DEM = EMA9(DIF), MACD = 2 (DIF - DEM)."""
    dif = ema(close, fast) - ema(close, slow)
    dem = ema(dif, signal)
    return dif, dem, 2.0 * (dif - dem)


def _as_matrix(x: np.ndarray) -> np.ndarray:
    return x.reshape(1, -1) if x.ndim == 1 else x


def wilder_rsi(close: np.ndarray, n: int) -> np.ndarray:
    """Wilder RSI per column of each slice (rows = slices); NaN before column n."""
    X = _as_matrix(np.asarray(close, dtype=float))
    m, L = X.shape
    out = np.full((m, L), np.nan)
    if L <= n:
        return out if close.ndim > 1 else out[0]
    d = X[:, 1:] - X[:, :-1]
    gain = np.maximum(d, 0.0)
    loss = np.maximum(-d, 0.0)
    up = smoothed(gain[:, :n].mean(axis=1), gain[:, n:], 1 / n)
    total = up + smoothed(loss[:, :n].mean(axis=1), loss[:, n:], 1 / n)
    out[:, n:] = np.where(total == 0, 0.0, 100.0 * up / np.where(total == 0, 1.0, total))
    return out if close.ndim > 1 else out[0]


def wilder_atr(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder ATR per column; true range from column 1; NaN before column n."""
    H, Lo, C = (_as_matrix(np.asarray(a, dtype=float)) for a in (high, low, close))
    m, L = C.shape
    out = np.full((m, L), np.nan)
    if L <= n:
        return out if close.ndim > 1 else out[0]
    prev = C[:, :-1]
    tr = np.maximum.reduce([H[:, 1:] - Lo[:, 1:], np.abs(H[:, 1:] - prev), np.abs(Lo[:, 1:] - prev)])
    out[:, n:] = smoothed(tr[:, :n].mean(axis=1), tr[:, n:], 1 / n)
    return out if close.ndim > 1 else out[0]


def macd_mean_seeded(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """Mean-seeded MACD, signal and histogram per column; NaN before column slow + signal - 2.

    Both EMAs start at column slow-1 from the mean of their last ``fast`` or
    ``slow`` closes; the signal starts at column slow+signal-2 from the mean
    of the first ``signal`` MACD values, and the histogram is not doubled.
    """
    X = _as_matrix(np.asarray(close, dtype=float))
    m, L = X.shape
    mac = np.full((m, L), np.nan)
    sig = np.full((m, L), np.nan)
    start = slow - 1
    sig_start = start + signal - 1
    if L > start:
        later = X[:, start + 1 :]
        quick = smoothed(X[:, start - fast + 1 : start + 1].mean(axis=1), later, 2 / (fast + 1))
        mac[:, start:] = quick - smoothed(X[:, : start + 1].mean(axis=1), later, 2 / (slow + 1))
    if L > sig_start:
        first = mac[:, start : sig_start + 1].mean(axis=1)
        sig[:, sig_start:] = smoothed(first, mac[:, sig_start + 1 :], 2 / (signal + 1))
    mac[:, :sig_start] = np.nan
    hist = mac - sig
    if close.ndim == 1:
        return mac[0], sig[0], hist[0]
    return mac, sig, hist


def average_rank_of_last(R: np.ndarray) -> np.ndarray:
    """Per row: average rank of the last value among the row's non-NaN values, divided by their count."""
    v = R[:, -1:]
    valid = ~np.isnan(R)
    cnt = valid.sum(axis=1)
    less = (R < v).sum(axis=1)
    eq = (R == v).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = (less + (eq + 1) / 2.0) / cnt
    return np.where(np.isnan(v[:, 0]) | (cnt == 0), np.nan, out)


def _prefix_rank(values: np.ndarray, upto: int) -> np.ndarray:
    """Average-rank percentile of values[t] among values[0..t] for t < upto (prefix slices)."""
    own = values[:upto]
    return average_rank_of_last(_prefixes(own)) if len(own) else own.astype(float)


def _prefixes(values: np.ndarray) -> np.ndarray:
    """Every prefix of the values, right-aligned after NaNs, one per row."""
    padded = np.concatenate([np.full(len(values) - 1, np.nan), values])
    return sliding_window_view(padded, len(values))


def _windows(x: np.ndarray, L: int) -> np.ndarray:
    """Slices of length L ending at rows L-1 .. n-1, one per matrix row."""
    return sliding_window_view(np.asarray(x, dtype=float), L)


def sliced(full: np.ndarray, x_cols: Sequence[np.ndarray], L: int, fn) -> np.ndarray:
    """Value at each row of ``fn`` computed on the trailing slice of length L ending there.

    ``fn`` maps slice matrices to a matrix of per-column values; the answer
    is its last column. Slices shorter than L are prefixes, whose value is
    the full-history value ``full``.
    """
    n = len(full)
    out = np.array(full, dtype=float, copy=True)
    if n >= L:
        mats = [_windows(c, L) for c in x_cols]
        out[L - 1 :] = fn(*mats)[:, -1]
    return out


# ----------------------------------------------------------------------------
# Per-stock metric pass
# ----------------------------------------------------------------------------

SLICE_250, SLICE_50, SLICE_20 = 250, 50, 20

METRICS = (
    "ema12", "dif", "dem", "macd", "rsi14", "rsi60", "atr14",
    "ms_macd", "ms_signal", "ms_hist",
    "rsi60_s250", "rsi_rank_s250", "rsi14_s250",
    "hist_s250", "hist_prev_s250",
    "atr14_s50", "avg_atr_s50", "atr14_s20", "mean_atr_s20",
    "bar_no",
)


def series_metrics(
    pdf: pd.DataFrame, metrics: Sequence[str], passthrough: Sequence[str] = (), span: int = 12
) -> pd.DataFrame:
    """Requested metrics for one stock's rows (stock_code, trade_dt and doubles _c, _h, _l)."""
    pdf = pdf.sort_values("trade_dt", kind="stable")
    c = pdf["_c"].to_numpy(dtype=float)
    h = pdf["_h"].to_numpy(dtype=float)
    lo = pdf["_l"].to_numpy(dtype=float)
    n = len(c)
    want = set(metrics)
    out = {"stock_code": pdf["stock_code"].to_numpy(), "trade_dt": pdf["trade_dt"].to_numpy()}
    cache: dict[str, np.ndarray] = {}

    def rsi(p):
        key = f"rsi{p}"
        if key not in cache:
            cache[key] = wilder_rsi(c, p)
        return cache[key]

    def atr():
        if "atr" not in cache:
            cache["atr"] = wilder_atr(h, lo, c, 14)
        return cache["atr"]

    if "bar_no" in want:
        out["bar_no"] = np.arange(n, dtype=float)
    if "ema12" in want:
        out["ema12"] = ema(c, span)
    if want & {"dif", "dem", "macd"}:
        dif, dem, mac = macd(c)
        out.update({"dif": dif, "dem": dem, "macd": mac})
    if "rsi14" in want:
        out["rsi14"] = rsi(14)
    if "rsi60" in want:
        out["rsi60"] = rsi(60)
    if "atr14" in want:
        out["atr14"] = atr()
    if want & {"ms_macd", "ms_signal", "ms_hist", "hist_s250", "hist_prev_s250"}:
        mm, ms, mh = macd_mean_seeded(c)
        out.update({"ms_macd": mm, "ms_signal": ms, "ms_hist": mh})
        if want & {"hist_s250", "hist_prev_s250"}:
            last = np.array(mh, copy=True)
            prev = np.concatenate([[np.nan], mh[:-1]])
            if n >= SLICE_250:
                _, _, H = macd_mean_seeded(_windows(c, SLICE_250))
                last[SLICE_250 - 1 :] = H[:, -1]
                prev[SLICE_250 - 1 :] = H[:, -2]
            out["hist_s250"], out["hist_prev_s250"] = last, prev
    if want & {"rsi60_s250", "rsi_rank_s250"}:
        full = rsi(60)
        val = np.array(full, copy=True)
        rank = np.full(n, np.nan)
        rank[: min(n, SLICE_250 - 1)] = _prefix_rank(full, SLICE_250 - 1)
        if n >= SLICE_250:
            R = wilder_rsi(_windows(c, SLICE_250), 60)
            val[SLICE_250 - 1 :] = R[:, -1]
            rank[SLICE_250 - 1 :] = average_rank_of_last(R)
        out["rsi60_s250"], out["rsi_rank_s250"] = val, rank
    if "rsi14_s250" in want:
        out["rsi14_s250"] = sliced(rsi(14), [c], SLICE_250, lambda X: wilder_rsi(X, 14))
    if want & {"atr14_s50", "avg_atr_s50"}:
        a50 = np.full(n, np.nan)
        avg50 = np.full(n, np.nan)
        if n >= SLICE_50:
            A = wilder_atr(_windows(h, SLICE_50), _windows(lo, SLICE_50), _windows(c, SLICE_50), 14)
            a50[SLICE_50 - 1 :] = A[:, -1]
            avg50[SLICE_50 - 1 :] = np.nanmean(A[:, -20:], axis=1)
        out["atr14_s50"], out["avg_atr_s50"] = a50, avg50
    if want & {"atr14_s20", "mean_atr_s20"}:
        full = atr()
        a20 = np.array(full, copy=True)
        mean20 = np.full(n, np.nan)
        for t in range(min(n, SLICE_20 - 1)):
            seg = full[: t + 1]
            if np.any(~np.isnan(seg)):
                mean20[t] = np.nanmean(seg)
        if n >= SLICE_20:
            A = wilder_atr(_windows(h, SLICE_20), _windows(lo, SLICE_20), _windows(c, SLICE_20), 14)
            a20[SLICE_20 - 1 :] = A[:, -1]
            mean20[SLICE_20 - 1 :] = np.nanmean(A, axis=1)
        out["atr14_s20"], out["mean_atr_s20"] = a20, mean20
    for col in passthrough:
        out[col] = pdf[col].to_numpy()
    frame = pd.DataFrame(out)
    return frame[["stock_code", "trade_dt", *passthrough, *metrics]]


def daily_series(daily: DataFrame) -> DataFrame:
    """The unadjusted series the indicators run on: (stock_code, trade_dt, close, high, low)."""
    return daily.where(F.col("adjust_type") == 0).select("stock_code", "trade_dt", "close", "high", "low")


def recursive_metrics(series: DataFrame, metrics: Sequence[str], passthrough: Sequence[str] = ()) -> DataFrame:
    """Recursive and sliced metrics per stock and day as doubles (NaN warm-ups become NULL).

    ``passthrough`` columns of ``series`` ride along unchanged, so callers
    need no join back. When ``series`` is already partitioned by stock_code
    (for example by a window), the grouping adds no shuffle.
    """
    unknown = set(metrics) - set(METRICS)
    if unknown:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    kept = [series.schema[c] for c in passthrough]
    schema = T.StructType(
        [T.StructField("stock_code", T.StringType()), T.StructField("trade_dt", T.IntegerType())]
        + [T.StructField(f.name, f.dataType) for f in kept]
        + [T.StructField(m, T.DoubleType()) for m in metrics]
    )
    cols, keep = list(metrics), list(passthrough)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return series_metrics(pdf, cols, keep)

    prepared = series.select(
        "stock_code",
        "trade_dt",
        *keep,
        F.col("close").cast("double").alias("_c"),
        F.col("high").cast("double").alias("_h"),
        F.col("low").cast("double").alias("_l"),
    )
    out = prepared.groupBy("stock_code").applyInPandas(run, schema)
    return out.select(
        "stock_code", "trade_dt", *keep,
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in metrics],
    )


# ----------------------------------------------------------------------------
# JVM-side indicators
# ----------------------------------------------------------------------------


def _series_window(frame: tuple[int, int] | None = None) -> Window:
    w = Window.partitionBy("stock_code").orderBy("trade_dt")
    return w.rowsBetween(*frame) if frame else w


def moving_average(series: DataFrame, col: str = "close", n: int = 20, name: str = "ma20") -> DataFrame:
    """Trailing mean over n rows; NULL until n rows exist."""
    w = _series_window((1 - n, 0))
    return series.withColumn(
        name, F.when(F.count(col).over(w) >= n, F.avg(col).over(w).cast("double"))
    )


def cci(series: DataFrame, n: int = 14, name: str = "cci14") -> DataFrame:
    """Commodity channel index over n rows on exact decimals; 0 when the mean deviation is 0."""
    w = _series_window((1 - n, 0))
    s = (F.col("high") + F.col("low") + F.col("close")).cast("decimal(14,2)")
    with_s = series.withColumn("_s", s)
    total = F.sum("_s").over(w).cast("decimal(18,2)")
    window_vals = F.collect_list("_s").over(w)
    zero = F.lit(0).cast("decimal(22,2)")
    dev = F.aggregate(
        window_vals,
        zero,
        lambda acc, x: (acc + F.abs(x * F.lit(n) - total)).cast("decimal(22,2)"),
    )
    num = (F.col("_s") * F.lit(n) - total).cast("double") * F.lit(float(n))
    value = F.when(dev == 0, F.lit(0.0)).otherwise(num / (F.lit(0.015) * dev.cast("double")))
    return with_s.withColumn(name, F.when(F.count("_s").over(w) >= n, value)).drop("_s")


def pct_rank(df: DataFrame, col: str, by: str | Sequence[str], name: str = "pct_rank") -> DataFrame:
    """Average rank of ``col`` within ``by`` divided by the non-NULL count; NULL stays NULL.

    Not SQL ``percent_rank``: ties share the mean of the ranks they span.
    """
    by = [by] if isinstance(by, str) else list(by)
    w_order = Window.partitionBy(*by).orderBy(F.col(col).asc_nulls_last())
    w_all = Window.partitionBy(*by)
    # Ties: a range frame of exactly the current value, on the same partitioning, so no extra shuffle.
    w_tie = w_order.rangeBetween(Window.currentRow, Window.currentRow)
    avg_rank = F.rank().over(w_order) + (F.count(F.lit(1)).over(w_tie) - 1) / 2.0
    return df.withColumn(
        name, F.when(F.col(col).isNotNull(), avg_rank / F.count(col).over(w_all))
    )
