"""Open conversations, weekly overviews, tone shifts and privacy requests against plain statements of their rules."""

from __future__ import annotations

import json
import random
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
import regex

from mailsift.functions.records import parse_summary_docs
from mailsift.operators import conversations, store_reports
from mailsift.operators.privacy import answer_requests
from mailsift.operators.sender_shifts import sentiment_shifts
from mailsift.plans import reports
from mailsift.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def address(sender):
    found = regex.findall(r"<([^<>]*)>", sender or "")
    found = (found[-1] if found else sender or "").strip().lower()
    return found if "@" in found else None


def test_open_conversations(spark, tables):
    headers = read_table(spark, tables, "mail_headers")
    mails = {r.mail_id: r for r in headers.collect()}
    threads = defaultdict(list)
    for r in conversations.mail_threads(headers).orderBy("thread_id", "position").collect():
        if address(mails[r.mail_id]["from"]):
            threads[r.thread_id].append(mails[r.mail_id])
    want = []
    for thread, rows in threads.items():
        waiting = []
        for r in rows:
            waiting = [] if address(r["from"]).endswith("@corp.example") else [*waiting, r]
        if waiting:
            want.append((thread, address(waiting[-1]["from"]), waiting[0].sent_at, len(waiting)))
    got = reports.open_conversations(spark, tables).select("thread_id", "from_address", "waiting_since", "waiting_mails").collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) < len(threads)


def test_planted_shifts_are_found(spark):
    made, start = random.Random(5), datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows, at = [], {}
    for s in range(30):
        n = made.randrange(40, 90)
        at[s] = made.randrange(12, n - 12)
        rows += [(f"s{s}@example.org", start + timedelta(hours=i), 1000 * s + i, made.gauss(0.4 if s < 15 and i >= at[s] else 0.0, 0.15))
                 for i in range(n)]
    rows += [("same@example.org", start + timedelta(hours=i), i, 0.1) for i in range(20)] + [("few@example.org", start, 1, 0.1)] * 19
    frame = lambda plus: spark.createDataFrame([(a, t, i, p + plus) for a, t, i, p in rows], "from string, ingest_ts timestamp, mail_id long, polarity double")
    got = {r.address: r for r in sentiment_shifts(frame(0)).collect()}
    assert len(got) == 31
    for s in range(30):
        r = got[f"s{s}@example.org"]
        assert r.shifted == (s < 15)
        assert s >= 15 or abs((r.shift_at.astimezone(timezone.utc) - start) / timedelta(hours=1) - at[s]) <= 2
    assert got["same@example.org"].strength == 0 and got["same@example.org"].shift_at.astimezone(timezone.utc) == start + timedelta(hours=10)
    for r in sentiment_shifts(frame(3)).collect():
        assert (r.shift_at, r.strength) == (got[r.address].shift_at, pytest.approx(got[r.address].strength, abs=1e-6))


def holds(value, wanted):
    if isinstance(value, str):
        return any(m.rstrip(".").lower() == wanted for m in regex.findall(r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}.-]+", value))
    return any(holds(v, wanted) for v in (value.values() if isinstance(value, dict) else value if isinstance(value, list) else []))


def names(message, wanted):
    try:
        record = json.loads(message)
    except ValueError:
        record = None
    return holds(record, wanted) if isinstance(record, dict) else wanted in message.lower()


def test_privacy_requests(spark, tables, scratch):
    docs = read_table(spark, tables, "summary_docs")
    key = lambda r: (r.mail_id, r.ingest_ts, r.message)
    want = Counter((a, *key(r)) for r in docs.collect() for a in reports.REQUESTED if r.message and names(r.message, a))
    got = answer_requests(docs, reports.REQUESTED, f"{scratch}/first").collect()
    assert Counter((r.address, *key(r)) for r in got) == want and want
    left = spark.read.parquet(f"{scratch}/first/store")
    gone = {k[1:] for k in want}
    assert Counter(map(key, left.collect())) == Counter(key(r) for r in docs.collect() if key(r) not in gone)
    assert answer_requests(left, reports.REQUESTED, f"{scratch}/second").collect() == []


def test_addresses_hidden_in_documents(spark, scratch):
    """Documents made up for the test; the comment is whether they name the address."""
    asked = "Ann@Example.org"
    messages = {'{"x":[{"y":"to ann@example.org."}]}': True, '{"ann@example.org":"no"}': False, '{"x":"joann@example.org"}': False,
                '{"x":"ann\\u0040example.org"}': True, '{"x":"ANN@EXAMPLE.ORG, bob@example.org"}': True, '{"x":"ann@example.orgs"}': False,
                '{"x":"ann@example.org","x":"b"}': True, 'cut {"x":"joann@example.org': True, '["ann@example.org"]': True, "{}": False}
    docs = spark.createDataFrame([(i, None, m) for i, m in enumerate([*messages, None])], "mail_id long, ingest_ts timestamp, message string")
    got = answer_requests(docs, [asked], scratch + "/out").collect()
    assert {r.message for r in got} == {m for m, named in messages.items() if named} and {r.address for r in got} == {"ann@example.org"}


def test_coverage_of_long_mails_does_not_split_the_summary_for_every_word(spark):
    # Made up for the test: 6,000 different words, of which the summary holds every second one.
    words = ["".join(chr(97 + int(d)) for d in f"{i:05d}") for i in range(6000)]
    record = json.dumps({"from": "a@example.org", "message": " ".join(words), "summary": " ".join(words[::2])})
    docs = spark.createDataFrame([(1, datetime(2024, 5, 1, tzinfo=timezone.utc), record)], "mail_id long, ingest_ts timestamp, message string")
    start = time.monotonic()
    row = store_reports.summary_coverage(parse_summary_docs(docs), ["the"]).first()
    assert (row["from"], row.mails, row.coverage_mean) == ("a@example.org", 1, 0.5)
    assert time.monotonic() - start < 20
