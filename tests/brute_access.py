"""Row-at-a-time reference parser for app-event lines, used to check the Spark parser."""

from __future__ import annotations

import json
import re

TEXT = ["deviceType", "uid", "os", "ip", "channel", "event", "net", "device", "version"]
DIGITS = re.compile(r"^[+-]?[0-9]+\Z")


class _Dup(Exception):
    pass


def _no_dup(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise _Dup()
        d[k] = v
    return d


def _whole(v, bits):
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    if v is None:
        return True, 0
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return lo <= v <= hi, v
    if isinstance(v, str) and DIGITS.match(v):
        n = int(v)
        return lo <= n <= hi, n
    return False, None


def parse_line(line):
    """Return the event dict of a valid line, or None."""
    if line is None:
        return None
    try:
        obj = json.loads(line, object_pairs_hook=_no_dup)
    except (ValueError, _Dup):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in TEXT:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return None
        out[f] = v
    ok, out["nu"] = _whole(obj.get("nu"), 32)
    if not ok:
        return None
    ok, out["time"] = _whole(obj.get("time"), 64)
    if not ok:
        return None
    p = obj.get("product")
    if p is None:
        out["product"] = None
    elif isinstance(p, dict):
        name, cat = p.get("name"), p.get("category")
        if (name is not None and not isinstance(name, str)) or (cat is not None and not isinstance(cat, str)):
            return None
        out["product"] = (name, cat)
    else:
        return None
    return out
