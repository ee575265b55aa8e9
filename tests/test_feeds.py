"""Log, JSON, text-feed, person-CSV and page jobs against plain-Python versions."""

import json
from collections import Counter, defaultdict

import brute
from test_orders import bag
from tidewatch.plans import pages, people, text


def _json_or_none(b):
    if b is None:
        return None
    try:
        return json.loads(b.decode("utf-8"), parse_constant=brute._no_constants)
    except (UnicodeDecodeError, ValueError):
        return None


def test_text_jobs(spark, folder):
    lines = brute.rows(folder, "socket_lines")
    toks = [(r["arrived_at"], r["connection"], r["line"], tuple(brute.java_split(r["line"]))) for r in lines]
    got = Counter((a, c, li, tuple(t)) for a, c, li, t in text.socket_line_tokens(spark, folder).collect())
    assert got == Counter(toks)
    assert bag(text.word_pairs(spark, folder)) == Counter((a, w, 1) for a, _, _, t in toks for w in t)
    win = Counter((brute.bucket(a, 5), w) for a, _, _, t in toks for w in t)
    assert bag(text.window_word_counts(spark, folder)) == Counter({(k[0], k[1], n): 1 for k, n in win.items()})
    total = Counter(w for *_, t in toks for w in t)
    assert bag(text.word_counts_total(spark, folder)) == Counter({(w, n): 1 for w, n in total.items()})
    per_min = defaultdict(Counter)
    for a, _, _, t in toks:
        for w in t:
            if w:
                per_min[brute.bucket(a, 60)][w] += 1
    want = Counter()
    for win_, c in per_min.items():
        for rank, (w, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:3], 1):
            want[(win_, rank, w, n)] += 1
    assert bag(text.top_words_per_minute(spark, folder)) == want
    distinct = defaultdict(set)
    for a, _, _, t in toks:
        distinct[brute.bucket(a, 60)].update(w for w in t if w)
    got = {(r[0]["start"], r[0]["end"]): r[1] for r in text.distinct_words_per_window_approx(spark, folder).collect()}
    assert set(got) == set(distinct)
    for k, s in distinct.items():
        assert abs(got[k] - len(s)) <= 0.05 * len(s)


def test_person_jobs(spark, folder):
    rows = brute.people(folder)
    assert bag(people.person_rows_parsed(spark, folder)) == Counter(
        (r["line_id"], r["file_name"], r["name"], r["age"], r["timestamp"]) for r in rows)
    rej = []
    for r in rows:
        if r["n"] != 3:
            reason = "field_count"
        elif r["age_txt"] is not None and r["age"] is None:
            reason = "bad_age"
        elif r["timestamp"] is None:
            reason = "bad_timestamp"
        else:
            continue
        rej.append((r["line_id"], r["file_name"], r["line_no"], r["line"], reason))
    assert bag(people.person_rows_rejected(spark, folder)) == Counter(rej)
    timed = [r for r in rows if r["timestamp"] is not None]
    allc = Counter((brute.bucket(r["timestamp"], 600), r["name"]) for r in timed)
    over = Counter((brute.bucket(r["timestamp"], 600), r["name"]) for r in timed
                   if r["age"] is not None and r["age"] > 20)
    assert bag(people.name_window_counts(spark, folder)) == Counter({(*k, n): 1 for k, n in allc.items()})
    assert bag(people.name_window_counts_filtered(spark, folder)) == Counter({(*k, n): 1 for k, n in over.items()})
    assert bag(people.name_window_counts_paired(spark, folder)) == Counter(
        {(*k, n, over.get(k, 0)): 1 for k, n in allc.items()})


def test_page_jobs(spark, folder):
    snaps = brute.rows(folder, "page_snapshots")
    watches = brute.rows(folder, "page_watches")
    html = {s["snapshot_id"]: brute.utf8(s["body"]) for s in snaps}
    assert bag(pages.page_bodies_decoded(spark, folder)) == Counter(
        (s["snapshot_id"], s["url"], s["fetched_at"], s["http_status"], html[s["snapshot_id"]]) for s in snaps)
    kw = "Sonderprüfung"
    hit = {i: h is not None and kw in h for i, h in html.items()}
    assert bag(pages.page_keyword_matches(spark, folder, kw)) == Counter(
        (s["snapshot_id"], s["url"], s["fetched_at"], hit[s["snapshot_id"]]) for s in snaps)
    got = pages.page_keyword_alerts(spark, folder, kw, "s@x.example", ["a@x.example", "b@x.example"], "Betreff ü")
    want = Counter((s["snapshot_id"], s["url"], "s@x.example", ("a@x.example", "b@x.example"), "Betreff ü", s["url"])
                   for s in snaps if hit[s["snapshot_id"]])
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4], r[5]) for r in got.collect()) == want

    def shows(s, w):
        h = html[s["snapshot_id"]]
        return h is not None and w["keyword"] in h
    want = Counter((s["snapshot_id"], w["watch_id"], s["url"], s["fetched_at"], w["sender"],
                    None if w["recipients"] is None else tuple(w["recipients"]), w["subject"], s["url"])
                   for s in snaps for w in watches if s["url"] == w["url"] and shows(s, w))
    got = Counter((*r[:5], None if r[5] is None else tuple(r[5]), *r[6:])
                  for r in pages.page_watch_alerts(spark, folder).collect())
    assert got == want
    trans, status = Counter(), Counter()
    for w in watches:
        seq = sorted((s for s in snaps if s["url"] == w["url"]), key=lambda s: (s["fetched_at"], s["snapshot_id"]))
        prev = False
        for s in seq:
            m = shows(s, w) and html[s["snapshot_id"]] != ""
            if m and not prev:
                trans[(w["watch_id"], s["snapshot_id"], s["url"], s["fetched_at"], w["keyword"])] += 1
            prev = m
        last = seq[-1] if seq else None
        status[(w["watch_id"], w["url"], w["keyword"],
                *((last["snapshot_id"], last["fetched_at"], last["http_status"], shows(last, w))
                  if last else (None, None, None, None)))] += 1
    assert bag(pages.page_keyword_transitions(spark, folder)) == trans
    assert bag(pages.page_watch_status(spark, folder)) == status


def test_previous_in_order_across_blocks(spark):
    from datetime import datetime, timedelta
    from tidewatch.operators.pages import previous_in_order
    base = datetime(2026, 6, 1)
    # Gaps of several blocks, ties on time broken by id, two keys.
    times = [0, 5, 5, 40, 200, 201, 500, 999]
    data = [(k, i, base + timedelta(seconds=t), (i * 7 + k) % 3 == 0) for k in (1, 2) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "k int, id int, t timestamp, v boolean")
    want = {}
    for k in (1, 2):
        prev = None
        for i, t in enumerate(times):
            want[(k, i)] = prev
            prev = (i * 7 + k) % 3 == 0
    for block in (1, 10, 100, 86400):
        got = {(r["k"], r["id"]): r["_prev"] for r in previous_in_order(df, "k", ["t", "id"], "v", "t", block).collect()}
        assert got == want
