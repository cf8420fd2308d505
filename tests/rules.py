"""Plain-Python statements of the scrub, returns and bar rules, used as brute-force checks."""

from __future__ import annotations

import datetime
import math
import re

import numpy as np

STAMP = re.compile(r"^(\d{4})(\d{2})(\d{2}):(\d{2}):(\d{2}):(\d{2})\.(\d{1,6})$")
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")


def parse_line(raw: str):
    """(micros, price, volume, status) of one raw tick line."""
    fields = raw.split(",")
    if len(fields) < 3:
        return None, None, None, "malformed"
    m = STAMP.match(fields[0].strip())
    if not m:
        return None, None, None, "malformed"
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    if not (2001 <= y <= 2015 and h <= 23 and mi <= 59 and s <= 59):
        return None, None, None, "malformed"
    try:
        day = datetime.datetime(y, mo, d, tzinfo=datetime.timezone.utc)
    except ValueError:
        return None, None, None, "malformed"
    us = int(day.timestamp()) * 1_000_000 + h * 3_600_000_000 + mi * 60_000_000 + s * 1_000_000
    us += int(m.group(7).ljust(6, "0"))

    def number(x):
        x = x.strip()
        return float(x) if NUMBER.match(x) else None

    p, v = number(fields[1]), number(fields[2])
    ok = p is not None and v is not None and 0 < p < 20000 and 0 < v < 1e7
    return us, p, v, "valid" if ok else "out_of_range"


def scrub(lines):
    """lines: iterable of (seq, feed, raw).  Returns ({seq: verdict}, {seq: (ahead, behind, vote)}, returns)."""
    parsed = {}
    by_feed: dict[str, list] = {}
    verdicts = {}
    for seq, feed, raw in lines:
        t, p, v, st = parse_line(raw)
        if st == "malformed":
            verdicts[seq] = "malformed"
            continue
        by_feed.setdefault(feed, []).append((seq, t, p, st))
    votes, rets = {}, []
    for feed, rows in by_feed.items():
        rows.sort()
        n = len(rows)
        last_signal = None
        prev = None
        for i, (seq, t, p, st) in enumerate(rows):
            ahead = sum(1 for k in range(1, 10) if i + k < n and abs(rows[i + k][1] - t) < 2_000_000)
            behind = sum(1 for k in range(1, 11) if i - k >= 0 and abs(rows[i - k][1] - t) < 2_000_000)
            vote = ahead >= 7 if i + 9 <= n - 1 else behind >= 8
            votes[seq] = (ahead, behind, vote)
            near = last_signal is not None and abs(t - last_signal) <= 2_000_000
            signal = st == "valid" and (vote or near)
            verdicts[seq] = "signal" if signal else "noise"
            if signal:
                if prev is not None:
                    d = abs(t - prev[0])
                    if 50_000 <= d <= 1_000_000:
                        if prev[0] <= t:
                            r = (p - prev[1]) / prev[1] / math.sqrt(d)
                        else:
                            r = (prev[1] - p) / p / math.sqrt(d)
                        rets.append((feed, seq, r))
                prev = (t, p)
                last_signal = t
    return verdicts, votes, rets


def bars(prints, interval_us=300_000_000, alpha=0.95):
    """prints: list of (seq, micros, price, volume) for one key.  Rows (bar, idx, price, volume, cnt, volbar, ema, vwap)."""
    prints = sorted(prints, key=lambda r: (r[1], r[0]))
    t = np.array([r[1] for r in prints], dtype=np.int64)
    first, last = int(t[0]), int(t[-1])
    n = math.floor((2 * (last - first) + interval_us) / (2 * interval_us))
    out = []
    if n <= 0:
        return out
    grid = first + np.arange(n, dtype=np.int64) * interval_us
    idx = np.searchsorted(t, grid, side="right") - 1
    vol = [r[3] for r in prints]
    cum = np.concatenate([[0], np.cumsum(vol)])
    # The VWAP is the ratio of two averages; the volume average is kept as a logarithm
    # so that long runs of empty bars cannot underflow it, and the ratio is updated as a
    # weighted mean of the new price and the previous ratio.
    ema = ratio = None
    log_den = -math.inf
    for k in range(n):
        i = int(idx[k])
        volbar = float((cum[idx[k + 1]] - cum[i]) if k < n - 1 else (cum[-1] - cum[i]))
        price = prints[i][2]
        ema = price if k == 0 else alpha * price + (1 - alpha) * ema
        weight = 1.0 if k == 0 else alpha
        older = log_den + math.log(1 - alpha) if k > 0 and alpha < 1 else -math.inf
        if volbar > 0:
            new = math.log(weight * volbar)
            log_den = np.logaddexp(new, older)
            share = math.exp(new - log_den)
            ratio = price if ratio is None else share * price + (1 - share) * ratio
        else:
            log_den = older
        cnt = i if k == 0 else i - int(idx[k - 1])
        out.append((k, i, price, prints[i][3], cnt, volbar, ema, ratio))
    return out


def anderson_darling(values):
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 4:
        return None
    mu, sd = x.mean(), x.std()
    if sd == 0:
        return None
    z = (x - mu) / sd
    lo = np.array([math.log(0.5 * math.erfc(-v / math.sqrt(2))) for v in z])
    hi = np.array([math.log(0.5 * math.erfc(v / math.sqrt(2))) for v in z])
    i = np.arange(1, n + 1)
    a2 = -n - np.sum((2 * i - 1) * lo + (2 * (n - i) + 1) * hi) / n
    return a2 * (1 + 4 / n - 25 / n**2)
