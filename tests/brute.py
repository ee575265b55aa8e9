"""Slow, obviously-correct versions of the jobs in plain Python, used as test oracles.

They read the same Parquet tables with pyarrow and follow the written rules of each
job line by line, sharing no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

KNOWN = ["id", "money", "state", "bank_no", "agent_id", "merchant_id", "group_id", "term_type",
         "trade_time"]
EPOCH = datetime(1970, 1, 1)


def rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet")
    out = table.to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(timezone.utc).replace(tzinfo=None)
    return out


def bucket(t, seconds):
    """[start, end) of the epoch-aligned window holding t."""
    s = math.floor((t - EPOCH).total_seconds() / seconds) * seconds
    start = EPOCH + timedelta(seconds=s)
    return (start, start + timedelta(seconds=seconds))


def parse_time(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_money(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(str(v).strip()) if isinstance(v, (int, float, str)) else None
    except InvalidOperation:
        return None
    if d is None or not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def _no_constants(name):
    raise ValueError(name)


def classify(value):
    """(event dict or None, reason or None) for one order record value."""
    if value is None:
        return None, "null_value"
    if len(value) == 0:
        return None, "empty"
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError):
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_object"
    t = parse_time(obj.get("trade_time"))
    if t is None:
        return None, "bad_time"
    ev = {k: as_text(obj.get(k)) for k in KNOWN}
    ev["money"] = as_money(obj.get("money"))
    ev["trade_time"] = t
    return ev, None


def events(folder):
    out = []
    for r in rows(folder, "order_messages"):
        ev, _ = classify(r["value"])
        if ev is not None:
            ev.update(kafka_offset=r["kafka_offset"], kafka_partition=r["kafka_partition"],
                      kafka_ts=r["kafka_ts"], value=r["value"])
            out.append(ev)
    return out


def rejected(folder):
    out = []
    for r in rows(folder, "order_messages"):
        _, reason = classify(r["value"])
        if reason:
            out.append((r["kafka_offset"], r["kafka_partition"], r["kafka_ts"], r["value"], reason))
    return out


def dedup(evs):
    first = {}
    for e in sorted(evs, key=lambda e: e["kafka_offset"]):
        first.setdefault(e["value"], e)
    return list(first.values())


def watched(folder):
    return [w for w in rows(folder, "watch_merchants") if w["org_type"] == "1"]


def watched_pairs(evs, folder):
    by_m = defaultdict(list)
    for w in watched(folder):
        if w["merchant_id"] is not None:
            by_m[w["merchant_id"]].append(w)
    return [(e, w) for e in evs for w in by_m.get(e["merchant_id"], [])]


def dim_counts(evs, dim, label=None):
    c = Counter((bucket(e["trade_time"], 60), e[dim], e["term_type"], e["state"]) for e in evs)
    return [(w, g, t, s, n, label or dim) for (w, g, t, s), n in c.items()]


def merchant_counts(folder):
    return dim_counts([e for e, _ in watched_pairs(events(folder), folder)], "merchant_id")


def watch_state_at(folder, when):
    table = {w["id"]: (w["org_type"], w["merchant_id"]) for w in rows(folder, "watch_merchants")}
    for c in sorted(rows(folder, "watch_changes"), key=lambda c: (c["changed_at"], c["change_id"])):
        if when is not None and c["changed_at"] > when:
            break
        if c["op"] == "delete":
            table.pop(c["id"], None)
        else:
            table[c["id"]] = (c["org_type"], c["merchant_id"])
    return table


def live_lookup_counts(folder):
    changes = sorted({c["changed_at"] for c in rows(folder, "watch_changes")})
    cache = {}
    paired = []
    import bisect
    for e in events(folder):
        i = bisect.bisect_right(changes, e["kafka_ts"])
        if i not in cache:
            state = watch_state_at(folder, changes[i - 1] if i else datetime(1, 1, 1))
            cache[i] = state
        for org_type, m in cache[i].values():
            if org_type == "1" and m is not None and m == e["merchant_id"]:
                paired.append(e)
    return dim_counts(paired, "merchant_id")


def success_rates(evs, key, seconds):
    acc = defaultdict(lambda: [0, 0])
    for e in evs:
        k = (bucket(e["trade_time"], seconds), e[key])
        acc[k][0] += e["state"] == "1"
        acc[k][1] += e["state"] == "2"
    return [(w, g, a, s, (s / a) if a else None) for (w, g), (a, s) in acc.items()]


def prior_max_lateness(evs, delay=30):
    """kafka_offset -> (watermark, late)."""
    out = {}
    by_p = defaultdict(list)
    for e in evs:
        by_p[e["kafka_partition"]].append(e)
    for part in by_p.values():
        best = None
        for e in sorted(part, key=lambda e: e["kafka_offset"]):
            wm = best - timedelta(seconds=delay) if best is not None else None
            out[e["kafka_offset"]] = (wm, wm is not None and e["trade_time"] < wm)
            best = e["trade_time"] if best is None else max(best, e["trade_time"])
    return out


def state_pairs(evs, within=3600):
    succ = defaultdict(list)
    for e in evs:
        if e["state"] == "2" and e["id"] is not None:
            succ[e["id"]].append(e)
    out = []
    for a in evs:
        if a["state"] != "1" or a["id"] is None:
            continue
        for s in succ.get(a["id"], []):
            d = (s["trade_time"] - a["trade_time"]).total_seconds()
            if 0 <= d <= within:
                out.append((a["id"], a["kafka_offset"], s["kafka_offset"], a["trade_time"],
                            s["trade_time"], a["merchant_id"], int(d)))
    return out


def java_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def csv_split(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line[j + 1] == ","):
                fields.append(("".join(buf), True))
                i = j + 1
                if i == n:
                    return fields
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            fields.append((line[i:], False))
            return fields
        fields.append((line[i:k], False))
        i = k + 1


def int32(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def person(line):
    f = [v for v, _ in csv_split(line)]

    def get(i):
        return f[i] if i < len(f) and f[i] != "" else None

    return get(0), int32(get(1)), parse_time(get(2)), len(f), get(1), get(2)


def people(folder):
    out = []
    for r in rows(folder, "person_csv_lines"):
        if r["line"] == "":
            continue
        name, age, ts, n, age_txt, ts_txt = person(r["line"])
        out.append(dict(r, name=name, age=age, timestamp=ts, n=n, age_txt=age_txt))
    return out


def utf8(b):
    return None if b is None else b.decode("utf-8", "replace")
