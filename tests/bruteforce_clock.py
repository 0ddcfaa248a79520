"""A plain-Python rebuild of the per-row clock, one file at a time, used as
an independent check of the Spark plan."""
from __future__ import annotations

import csv
import io
import re
import statistics
from datetime import datetime, timezone

TICK_NAMES = ["clock:tick#", "clock:tick", "tick#", "tick"]
DEC = re.compile(r"^[+-]?[0-9]+$")


def _fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line))) if line else [""]


def _epoch(d: str | None, t: str | None):
    d, t = (d or "").strip(), (t or "").strip()
    if not d or not t:
        return None
    tries = []
    if re.match(r"^[0-9]{4}-", d):
        tries = [(f"{d} {t}", ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"])]
    elif re.match(r"^[0-9]{8}$", d):
        tries = [(f"{d} {t.rjust(6, '0')}", ["%Y%m%d %H%M%S"])]
    elif re.match(r"^[0-9]{4}/", d):
        tries = [(f"{d} {t}", ["%Y/%m/%d %H:%M:%S"])]
    elif re.match(r"^[0-9]{1,2}/", d):
        tries = [(f"{d} {t}", ["%m/%d/%Y %H:%M:%S"])]
    for text, fmts in tries:
        for f in fmts:
            try:
                dt = datetime.strptime(text, f).replace(tzinfo=timezone.utc)
            except ValueError:
                continue
            # Python accepts one-digit fields where the strict layouts do not.
            if f.startswith("%Y-%m-%d") and not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$", text):
                return None
            if f == "%Y/%m/%d %H:%M:%S" and not re.match(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$", text):
                return None
            if f == "%Y%m%d %H%M%S" and not re.match(r"^[0-9]{8} [0-9]{6}$", text):
                return None
            if f == "%m/%d/%Y %H:%M:%S" and not re.match(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$", text):
                return None
            return int(dt.timestamp() // 1)
    return None


def clock_of_file(lines: dict[int, str]) -> dict[int, tuple]:
    """{line_no: text} of one file -> {row_idx: (unix, fractional_seconds, t_us)}."""
    header = [h.lower() for h in _fields(lines[0])]

    def pos(names):
        for n in names:
            if n in header:
                return header.index(n)
        return None
    pd_, pt_, pk_ = pos(["gps:date"]), pos(["gps:time"]), pos(TICK_NAMES)
    if pd_ is None or pt_ is None:
        return {}
    rows = []
    for ln in sorted(k for k in lines if k > 0):
        f = _fields(lines[ln])
        get = (lambda p: f[p] if p is not None and p < len(f) and f[p] != "" else None)
        tick = get(pk_)
        tick = int(tick.strip()) if tick is not None and DEC.match(tick.strip()) else None
        rows.append((ln, _epoch(get(pd_), get(pt_)), tick))
    groups: dict[int, list] = {}
    for ln, u, k in rows:
        if u is not None:
            groups.setdefault(u, []).append((ln, k))
    first = {u: g[0][1] for u, g in groups.items()}
    last = {u: g[-1][1] for u, g in groups.items()}
    rate = {}
    for u in groups:
        if u + 1 in groups and first[u] is not None and first[u + 1] is not None:
            d = first[u + 1] - first[u]
        else:
            d = None if last[u] is None or first[u] is None else last[u] - first[u]
        rate[u] = d if d is not None and d > 0 else None
    valid = [r for r in rate.values() if r is not None]
    med = statistics.median(valid) if valid else None
    out = {}
    for ln, u, k in rows:
        frac = None
        if u is not None:
            r = rate[u] if rate[u] is not None else med
            if k is not None and first[u] is not None and r is not None:
                frac = (k - first[u]) / r
        frac = min(max(frac if frac is not None else 0.0, 0.0), 0.999999)
        frac = round(frac * 1e6) / 1e6  # Python rounds half to even
        t_us = None
        if u is not None and u * 1_000_000 + round(frac * 1e6) > 0:
            t_us = u * 1_000_000 + round(frac * 1e6)
        out[ln] = (u, f"{frac:.6f}", t_us)
    return out
