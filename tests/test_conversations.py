"""Threads, reply times and search on small mailboxes made up for these tests."""

from __future__ import annotations

import datetime as dt

from mailsift.operators import conversations, search

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
HEADERS = "mail_id long, sent_at timestamp, `from` string, `to` array<string>, reply_to long"


def mail(mail_id, seconds, sender="a@x.example", to=("b@x.example",), reply_to=None):
    return mail_id, START + dt.timedelta(seconds=seconds), sender, None if to is None else list(to), reply_to


def threads(spark, rows):
    return {r.mail_id: (r.thread_id, r.thread_mails, r.position)
            for r in conversations.mail_threads(spark.createDataFrame(rows, HEADERS)).collect()}


def test_threads_join_through_missing_mails_circles_and_copies(spark):
    rows = [mail(10, 5, reply_to=3), mail(11, 1, reply_to=3), mail(12, 9, reply_to=11),   # 3 is not there
            mail(20, 0, reply_to=21), mail(21, 0, reply_to=20), mail(30, 0, reply_to=30), mail(40, 0), mail(40, 0)]
    assert threads(spark, rows) == {
        11: (10, 3, 1), 10: (10, 3, 2), 12: (10, 3, 3), 20: (20, 2, 1), 21: (20, 2, 2), 30: (30, 1, 1), 40: (40, 1, 1)}


def test_one_thread_may_hold_most_mails(spark):
    rows = [mail(i, -i, reply_to=1) for i in range(2, 2000)]
    assert threads(spark, rows) == {i: (2, 1998, 2000 - i) for i in range(2, 2000)}


def test_threads_of_an_empty_mailbox(spark):
    assert threads(spark, []) == {}


def test_reply_times_over_days_and_equal_times(spark):
    day = 86_400
    rows = [mail(1, 0), mail(2, 10), mail(3, 10, "B <B@x.example>", ["A@X.example", "a@x.example"]),
            mail(4, 3 * day, "b@x.example", ["a@x.example"]), mail(5, 4 * day), mail(6, 5, None), mail(7, 5, to=None),
            mail(8, 5, to=["a@x.example", "nobody"])]
    found = {(r.from_address, r.to_address): tuple(r)[2:]
             for r in conversations.reply_latency(spark.createDataFrame(rows, HEADERS)).collect()}
    a, b = "a@x.example", "b@x.example"
    answers = [10.0, 3 * day - 10.0]            # of mails 1 and 2; mail 5 waits
    assert found == {(a, b): (3, 2, sum(answers) / 2, min(answers), max(answers)),
                     (b, a): (2, 2, (4 * day - 10 + day) / 2, float(day), 4 * day - 10.0)}


def test_an_index_serves_later_searches(spark, scratch):
    mails = spark.createDataFrame([(1, "Stampante rotta"), (2, "rotta, rotta"), (3, None), (4, "")],
                                  "mail_id long, message string")
    search.write_index(mails, scratch)
    assert [r.mail_id for r in search.search(spark, scratch, ["ROTTA"]).orderBy("position").collect()] == [2, 1]
    assert search.search(spark, scratch, ["altro", ""]).count() == 0
    search.write_index(mails.where("mail_id = 1"), scratch)
    assert [r.mail_id for r in search.search(spark, scratch, ["rotta"]).collect()] == [1]
