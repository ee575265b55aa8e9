"""Order jobs against the plain-Python versions in tests/brute.py."""

from collections import Counter, defaultdict

import pytest

import brute
from tidewatch.plans import orders


def tup(row):
    out = []
    for v in row:
        if hasattr(v, "asDict") and set(v.asDict()) == {"start", "end"}:
            v = (v["start"], v["end"])
        elif isinstance(v, bytearray):
            v = bytes(v)
        elif isinstance(v, list):
            v = tuple(v)
        elif isinstance(v, float):
            v = round(v, 9)
        out.append(v)
    return tuple(out)


def bag(df):
    return Counter(tup(r) for r in df.collect())


def rounded(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


EVENT_COLS = ["id", "money", "state", "bank_no", "agent_id", "merchant_id", "group_id",
              "term_type", "trade_time"]


def test_decoded_and_rejected_partition_the_topic(spark, folder):
    evs = brute.events(folder)
    want = Counter((e["kafka_offset"], e["kafka_partition"], e["kafka_ts"],
                    *[e[c] for c in EVENT_COLS]) for e in evs)
    assert bag(orders.order_events_decoded(spark, folder)) == want
    assert bag(orders.order_messages_rejected(spark, folder)) == Counter(brute.rejected(folder))


def test_deduplicated(spark, folder):
    evs = brute.dedup(brute.events(folder))
    want = Counter((e["kafka_offset"], *[e[c] for c in EVENT_COLS]) for e in evs)
    got = orders.order_events_deduplicated(spark, folder).drop("kafka_partition", "kafka_ts")
    assert bag(got) == want


def test_unknown_fields(spark, folder):
    import json
    acc = {}
    for r in brute.rows(folder, "order_messages"):
        try:
            obj = json.loads(r["value"].decode("utf-8"), object_pairs_hook=lambda p: ("O", p))
        except Exception:
            continue
        if not (isinstance(obj, tuple) and obj[0] == "O"):
            continue
        for k in {k for k, _ in obj[1]} - set(brute.KNOWN):
            n, lo, hi = acc.get(k, (0, r["kafka_offset"], r["kafka_offset"]))
            acc[k] = (n + 1, min(lo, r["kafka_offset"]), max(hi, r["kafka_offset"]))
    want = Counter((k, *v) for k, v in acc.items())
    assert bag(orders.order_unknown_fields(spark, folder)) == want


def test_watch_list_jobs(spark, folder):
    w = brute.watched(folder)
    assert bag(orders.watched_merchants(spark, folder)) == Counter((r["org_type"], r["merchant_id"]) for r in w)
    ids = defaultdict(list)
    for r in w:
        if r["merchant_id"] is not None:
            ids[r["merchant_id"]].append(r["id"])
    want = Counter((m, len(v), tuple(sorted(v))) for m, v in ids.items() if len(v) >= 2)
    got = Counter((m, n, tuple(i)) for m, n, i in orders.watch_list_duplicate_merchants(spark, folder).collect())
    assert got == want
    final = brute.watch_state_at(folder, None)
    assert bag(orders.watch_list_current(spark, folder)) == Counter((i, o, m) for i, (o, m) in final.items())


def test_watched_events_and_enrichment(spark, folder):
    evs = brute.events(folder)
    pairs = brute.watched_pairs(evs, folder)
    want = Counter((e["kafka_offset"], *[e[c] for c in EVENT_COLS], w["org_type"]) for e, w in pairs)
    assert bag(orders.watched_order_events(spark, folder)) == want
    by_m = defaultdict(list)
    for w in brute.rows(folder, "watch_merchants"):
        by_m[w["merchant_id"]].append(w)
    want = Counter((e["kafka_offset"], *[e[c] for c in EVENT_COLS], w["org_type"], w["id"])
                   for e in evs if e["merchant_id"] is not None for w in by_m.get(e["merchant_id"], []))
    assert bag(orders.order_watch_enrichment(spark, folder)) == want


def test_dimension_counts(spark, folder):
    evs = brute.events(folder)
    assert bag(orders.merchant_order_counts(spark, folder)) == Counter(brute.merchant_counts(folder))
    for dim, job in [("bank_no", orders.bank_order_counts), ("agent_id", orders.order_counts_by_agent),
                     ("group_id", orders.order_counts_by_group)]:
        assert bag(job(spark, folder)) == Counter(brute.dim_counts(evs, dim))
    both = Counter(brute.merchant_counts(folder)) + Counter(brute.dim_counts(evs, "bank_no"))
    assert bag(orders.order_counts_all_dimensions(spark, folder)) == both
    dedup = Counter(brute.dim_counts(brute.dedup(evs), "bank_no"))
    assert bag(orders.bank_order_counts_deduplicated(spark, folder)) == dedup


def test_live_lookup(spark, folder):
    assert bag(orders.merchant_order_counts_live_lookup(spark, folder)) == Counter(brute.live_lookup_counts(folder))


def test_kafka_messages_match_counts(spark, folder):
    import json
    from datetime import datetime
    got = orders.order_counts_kafka_messages(spark, folder).collect()
    assert all(r["key"] is None for r in got)

    def back(v):
        d = json.loads(v)
        w = tuple(datetime.fromisoformat(d["window"][k]).replace(tzinfo=None) for k in ("start", "end"))
        return (w, d.get("groupBy"), d.get("term_type"), d.get("state"), d["count"], d["groupByType"])
    assert Counter(back(r["value"]) for r in got) == Counter(brute.merchant_counts(folder))


def test_rates_and_amounts(spark, folder):
    evs = brute.events(folder)
    assert bag(orders.order_success_rates(spark, folder)) == rounded(brute.success_rates(evs, "bank_no", 86400))
    assert bag(orders.order_success_rates_by_terminal(spark, folder)) == rounded(
        brute.success_rates(evs, "term_type", 60))
    paired = [e for e, _ in brute.watched_pairs(evs, folder)]
    rates = brute.success_rates(paired, "merchant_id", 60)
    assert bag(orders.merchant_success_rates(spark, folder)) == rounded(rates)
    alerts = [r for r in rates if r[2] >= 5 and r[4] is not None and r[4] < 0.5]
    assert bag(orders.success_rate_alerts(spark, folder)) == rounded(alerts)
    acc = defaultdict(lambda: [0, None, 0])
    for e in evs:
        if e["state"] == "2":
            a = acc[(brute.bucket(e["trade_time"], 60), e["bank_no"])]
            a[0] += 1
            if e["money"] is not None:
                a[1] = e["money"] if a[1] is None else a[1] + e["money"]
                a[2] += 1
    assert bag(orders.order_amounts_per_bank(spark, folder)) == Counter((*k, *v) for k, v in acc.items())


def test_top_counts_and_anomalies(spark, folder):
    evs = brute.events(folder)
    watched = {w["merchant_id"] for w in brute.watched(folder) if w["merchant_id"] is not None}
    c = Counter((brute.bucket(e["trade_time"], 3600), e["merchant_id"]) for e in evs if e["merchant_id"] in watched)
    per_w = defaultdict(list)
    for (w, m), n in c.items():
        per_w[w].append((-n, m))
    want = Counter()
    for w, lst in per_w.items():
        for rank, (n, m) in enumerate(sorted(lst)[:10], 1):
            want[(w, rank, m, -n)] += 1
    assert bag(orders.merchant_top_counts(spark, folder)) == want

    per_m = defaultdict(Counter)
    for e in evs:
        if e["merchant_id"] is not None:
            per_m[e["merchant_id"]][brute.bucket(e["trade_time"], 60)] += 1
    from fractions import Fraction
    want = []
    for m, cnt in per_m.items():
        vals = list(cnt.values())
        mean = Fraction(sum(vals), len(vals))
        var = sum((v - mean) ** 2 for v in vals) / len(vals)
        for w, n in cnt.items():
            if var > 0 and n > mean and (n - mean) ** 2 > 9 * var:
                sd = float(var) ** 0.5
                want.append((m, w, n, float(mean), sd, (n - float(mean)) / sd))
    got = orders.order_count_anomalies(spark, folder).collect()
    assert {(r[0], tup([r[1]])[0], r[2]) for r in got} == {(m, w, n) for m, w, n, *_ in want}
    by_key = {(m, w): (mean, sd, z) for m, w, n, mean, sd, z in want}
    for r in got:
        mean, sd, z = by_key[(r[0], tup([r[1]])[0])]
        assert r[3] == pytest.approx(mean) and r[4] == pytest.approx(sd) and r[5] == pytest.approx(z)


def test_lateness(spark, folder):
    evs = brute.events(folder)
    lag = brute.prior_max_lateness(evs)
    want = Counter()
    for e in evs:
        wm, late = lag[e["kafka_offset"]]
        if late:
            want[(e["kafka_offset"], e["kafka_partition"], e["id"], e["merchant_id"], e["trade_time"], wm,
                  int((wm - e["trade_time"]).total_seconds()))] += 1
    assert bag(orders.late_order_events(spark, folder)) == want
    acc = defaultdict(lambda: [0, 0, None, 0])
    for e in evs:
        a = acc[brute.bucket(e["trade_time"], 3600)]
        delay = int(((e["kafka_ts"] - e["trade_time"]).total_seconds()) // 1)
        a[0] += 1
        a[1] += lag[e["kafka_offset"]][1]
        a[2] = delay if a[2] is None else max(a[2], delay)
        a[3] += delay > 60
    assert bag(orders.order_event_lateness(spark, folder)) == Counter((w, *v) for w, v in acc.items())


def test_prior_max_with_tiny_blocks(spark):
    """The blocked prefix scan gives the same answer whatever the block size."""
    from datetime import datetime, timedelta
    from tidewatch.operators.lateness import prior_max
    base = datetime(2026, 6, 1)
    data = [(p, o, base + timedelta(seconds=(o * 37) % 101)) for p in (0, 1) for o in range(60)]
    df = spark.createDataFrame(data, "kafka_partition int, kafka_offset bigint, trade_time timestamp")
    want = {}
    for p in (0, 1):
        best = None
        for o in range(60):
            want[(p, o)] = best
            t = base + timedelta(seconds=(o * 37) % 101)
            best = t if best is None else max(best, t)
    for block in (1, 7, 1 << 20):
        got = {(r[0], r[1]): r[3] for r in prior_max(df, block=block).collect()}
        assert got == want


def test_pairs_latency_and_latest(spark, folder):
    evs = brute.events(folder)
    pairs = brute.state_pairs(evs)
    assert bag(orders.order_state_pairs(spark, folder)) == Counter(pairs)
    acc = defaultdict(list)
    for p in pairs:
        acc[(brute.bucket(p[3], 3600), p[5])].append(p[6])
    want = rounded([(w, m, len(v), sum(v) / len(v), max(v)) for (w, m), v in acc.items()])
    assert bag(orders.order_success_latency(spark, folder)) == want
    best = {}
    for e in evs:
        if e["id"] is None:
            continue
        k = (e["trade_time"], e["kafka_offset"])
        if e["id"] not in best or k > (best[e["id"]]["trade_time"], best[e["id"]]["kafka_offset"]):
            best[e["id"]] = e
    want = Counter((i, e["state"], e["merchant_id"], e["bank_no"], e["money"], e["trade_time"], e["kafka_offset"])
                   for i, e in best.items())
    assert bag(orders.order_latest_states(spark, folder)) == want


def test_estimates_within_bounds(spark, folder):
    import math
    evs = brute.events(folder)
    ids = defaultdict(set)
    for e in evs:
        ids[(brute.bucket(e["trade_time"], 3600), e["bank_no"])].add(e["id"])
    got = {(tup([r[0]])[0], r[1]): r[2] for r in orders.order_distinct_ids_approx(spark, folder).collect()}
    assert set(got) == set(ids)
    for k, s in ids.items():
        exact = len(s - {None})
        assert abs(got[k] - exact) <= 0.05 * exact
    money = defaultdict(list)
    for e in evs:
        if e["state"] == "1" and e["money"] is not None:
            money[(brute.bucket(e["trade_time"], 3600), e["bank_no"])].append(float(e["money"]))
    got = {(tup([r[0]])[0], r[1]): r[2:] for r in orders.order_money_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(money)
    for k, v in money.items():
        v.sort()
        n, p50, p95 = got[k]
        assert n == len(v)
        assert v[math.ceil(0.49 * n) - 1] <= p50 <= v[math.ceil(0.51 * n) - 1]
        assert v[math.ceil(0.94 * n) - 1] <= p95 <= v[math.ceil(0.96 * n) - 1]


def test_topic_health(spark, folder):
    acc = defaultdict(lambda: [0, 0, 0, None])
    for r in brute.rows(folder, "order_messages"):
        ev, _ = brute.classify(r["value"])
        a = acc[(brute.bucket(r["kafka_ts"], 3600), r["kafka_partition"])]
        a[0] += 1
        if ev is None:
            a[2] += 1
        else:
            a[1] += 1
            d = int((r["kafka_ts"] - ev["trade_time"]).total_seconds() // 1)
            a[3] = d if a[3] is None else max(a[3], d)
    assert bag(orders.order_topic_health(spark, folder)) == Counter((*k, *v) for k, v in acc.items())


def test_sliding_counts(spark, folder):
    from datetime import timedelta
    want = Counter()
    for e, _ in brute.watched_pairs(brute.events(folder), folder):
        start, _ = brute.bucket(e["trade_time"], 60)
        for k in range(5):
            s = start - timedelta(minutes=k)
            want[((s, s + timedelta(minutes=5)), e["merchant_id"])] += 1
    got = bag(orders.order_counts_sliding(spark, folder))
    assert got == Counter({(w, m, n, "merchant_id"): 1 for (w, m), n in want.items()})


def test_success_rate_drops(spark, folder):
    """Against sums in plain Python over the per-minute rates."""
    rates = orders.merchant_success_rates(spark, folder).collect()
    total = {}
    for r in rates:
        a, s = total.get(r["merchant_id"], (0, 0))
        total[r["merchant_id"]] = (a + r["attempts"], s + r["successes"])
    want = {(r["window"]["start"], r["merchant_id"]) for r in rates if r["attempts"] >= 2
            and r["successes"] / r["attempts"] < 0.9 * total[r["merchant_id"]][1] / total[r["merchant_id"]][0]}
    found = orders.merchant_success_rate_drops(spark, folder, min_attempts=2, share=0.9).collect()
    assert want and {(r["window"]["start"], r["merchant_id"]) for r in found} == want and len(found) == len(want)


def test_a_rate_exactly_on_the_edge_is_no_drop(spark):
    """9 of 100 is a tenth of a usual rate of 9 in 10, which floating point doesn't see."""
    rows = [(1, "m", 100, 9), (2, "m", 9900, 8991), (1, "n", 100, 8), (2, "n", 9900, 8992)]
    rates = spark.createDataFrame(rows, "window int, merchant_id string, attempts long, successes long").selectExpr("*", "successes / attempts success_rate")
    assert [tuple(r)[:2] for r in orders.rate_drops(rates, 5, 0.1).collect()] == [(1, "n")]
