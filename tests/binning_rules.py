"""Plain-Python statements of the binning rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math


def quantile_cuts(values: list[float], n: int) -> list[float]:
    xs = sorted(values)
    if not xs:
        return []
    m = len(xs) - 1
    return sorted({xs[(i * m) // n] for i in range(1, n)})


def bins_for(xs_y: list[tuple[float, int]], cuts: list[float]) -> dict[int, list[int]]:
    """bin -> [freq, bads] for right-closed bins numbered 1 + #cuts below x."""
    out: dict[int, list[int]] = {}
    for x, y in xs_y:
        b = 1 + sum(1 for c in cuts if c < x)
        cell = out.setdefault(b, [0, 0])
        cell[0] += 1
        cell[1] += y
    return out


def valid(bins: dict[int, list[int]]) -> bool:
    keys = sorted(bins)
    cells = [bins[k] for k in keys]
    if any(not (0 < b < f) for f, b in cells):
        return False
    if len(cells) < 2:
        return True
    inc = all(cells[i][1] * cells[i + 1][0] < cells[i + 1][1] * cells[i][0] for i in range(len(cells) - 1))
    dec = all(cells[i][1] * cells[i + 1][0] > cells[i + 1][1] * cells[i][0] for i in range(len(cells) - 1))
    return inc or dec


def median(v: list[float]) -> float:
    s = sorted(v)
    k = len(s)
    return (s[(k - 1) // 2] + s[k // 2]) / 2.0


def search(rows: list[tuple[float | None, int]], method: str = "quantile", cap: int = 50) -> list[float]:
    present = [(x, y) for x, y in rows if x is not None]
    if method == "quantile":
        base = [x for x, _ in present]
    elif method == "event":
        base = [x for x, y in present if y == 1]
    else:
        base = sorted({x for x, _ in present})
    distinct = len(set(base))
    top = max(3, min(cap, distinct - 1)) - 1
    cands: list[tuple[int, list[float]]] = [(n, quantile_cuts(base, n)) for n in range(2, top + 1)]
    if method == "range":
        bad = [x for x, y in present if y == 1]
        if bad:
            cands.append((1000, [median(bad)]))
        if present:
            cands.append((1001, [median([x for x, _ in present])]))
    best = None
    for n, cuts in cands:
        b = bins_for(present, cuts)
        if valid(b):
            key = (-len(cuts), n)
            if best is None or key < best[0]:
                best = (key, cuts)
    return best[1] if best else []


def report(rows: list[tuple[float | None, int]], cuts: list[float]) -> list[tuple]:
    present = [(x, y) for x, y in rows if x is not None]
    missing = [y for x, y in rows if x is None]
    b = bins_for(present, cuts)
    cells = {k: [v[0], 0, v[1]] for k, v in b.items()}  # freq, miss, bads
    if missing:
        mf, mb = len(missing), sum(missing)
        order = sorted(cells, key=lambda k: (cells[k][2] / cells[k][0], k))
        if mb == 0:
            tgt = order[0]
        elif mb == mf:
            tgt = sorted(cells, key=lambda k: (-cells[k][2] / cells[k][0], k))[0]
        else:
            tgt = None
        if tgt is None:
            cells[0] = [mf, mf, mb]
        else:
            cells[tgt] = [cells[tgt][0] + mf, mf, cells[tgt][2] + mb]
    tb = sum(c[2] for c in cells.values())
    tg = sum(c[0] - c[2] for c in cells.values())
    out, cb, cg = [], 0, 0
    for k in sorted(cells):
        f, m, bd = cells[k]
        bs, gs = bd / tb, (f - bd) / tg
        woe = math.log(bs / gs) if bs > 0 and gs > 0 else None
        cb += bd
        cg += f - bd
        ks = round(100 * abs(cb / tb - cg / tg), 2)
        iv = round((bs - gs) * woe, 4) if woe is not None else None
        out.append((k, f, m, bd, round(bd / f, 4), round(woe, 4) if woe is not None else None, iv, ks))
    return out
