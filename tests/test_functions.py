"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailsift.functions.addresses import mailbox_address
from mailsift.functions.dates import sent_day, sent_ts
from mailsift.functions.records import MAIL_RECORD_SCHEMA, parse_json_object
from mailsift.functions.truncate import truncate_utf8
from mailsift.functions.wordlists import Lexicon


def one_col(spark, values, col_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {col_type}")


SENT_TIMES = [
    (" Mon, 23 Sep 2024 15:51:09 -0700 (PDT)", dt.datetime(2024, 9, 23, 22, 51, 9), dt.datetime(2024, 9, 23, 7, 0)),
    ("3 Jan 2024 1:02:03 +0100", dt.datetime(2024, 1, 3, 0, 2, 3), dt.datetime(2024, 1, 2, 23, 0)),
    (" Tue, 31 Feb 2024 10:00:00 +0000", None, None),
    (" 23 Sep 2024 15:51:09 GMT", None, None),
    ("%{[x-received][1]}", None, None),
    ("by mx.example.org", None, None),
    (None, None, None),
]


def test_sent_time_cases(spark):
    df = one_col(spark, [t for t, _, _ in SENT_TIMES])
    got = df.select("v", sent_ts(F.col("v")).alias("ts"), sent_day(F.col("v")).alias("day")).collect()
    by_text = {r.v: (r.ts, r.day) for r in got}
    for text, ts, day in SENT_TIMES:
        assert by_text[text] == (ts, day), text


CLEANING = [
    ("<p>Ciao&nbsp;<b>Anna</b></p>", "Ciao Anna"),
    ("<p>uno</p><p>due</p>", "unodue"),
    ("&lt;b&gt;x&lt;/b&gt;", "x"),
    ("a &amp;amp; b", "a & b"),
    ("a &amp b", "a & b"),
    ("vedi https://example.org/a?b=1, grazie", "vedi grazie"),
    ("HTTP://EXAMPLE.ORG www.example.org", "HTTP://EXAMPLE.ORG www.example.org"),
    ("fine\r\n\r\n", "fine "),
    ("<p>https://example.org</p><p>Ciao a tutti</p>", " a tutti"),
    ("Anna <anna@example.org> scrive", "Anna scrive"),
    ('<style>p{}</style><script>t="</p>"</script><!-- c -->ok', "ok"),
    ("1 < 2", "1 < 2"),
    ("no break space", "no break space"),
    ("", ""),
    (None, None),
]


def test_json_record_cases(spark):
    df = one_col(spark, ['{"to":["a","b"],"from":7,"z":1}', "{bad", "[1]",
                         '{"to":"\\u00e9","message":null}'])
    rows = df.select("v", parse_json_object(F.col("v"), MAIL_RECORD_SCHEMA).alias("r")).collect()
    got = {r.v: r.r for r in rows}
    first = got['{"to":["a","b"],"from":7,"z":1}']
    assert (first.to, first["from"], first.message, first.corrupt_record) == ('["a","b"]', "7", None, None)
    assert got["{bad"].to is None and got["{bad"].corrupt_record == "{bad"
    assert got["[1]"].corrupt_record == "[1]"
    assert got['{"to":"\\u00e9","message":null}'].to == "é"


def test_lexicon_from_table_pools_senses(spark):
    # Made-up lexicon rows with stray spelling and a missing score.
    rows = [("good", "en", "JJ", "word", 0.4, 0.5, 1.0), ("Good", "en", "NN", "word", 0.6, 0.7, 1.0),
            ("nice ", "en", "JJ", "word", None, 0.2, 1.0), ("very", "en", "RB", "intensifier", 0.1, 0.2, 1.5),
            ("not", "en", "RB", "negator", None, None, None)]
    table = spark.createDataFrame(rows, "word string, lang string, pos string, role string, "
                                        "polarity double, subjectivity double, intensity double")
    lex = Lexicon.from_table(table)
    assert lex.words["good"] == pytest.approx((0.5, 0.6))
    assert lex.words["nice"] == pytest.approx((0.0, 0.2))
    assert lex.intensifiers == {"very": 1.5}
    assert lex.negators == {"not"}


def test_truncation_keeps_whole_characters(spark):
    texts = ["a" * 999 + "é", "a" * 998 + "é", "a" * 997 + "€x", "€" * 400, "short", None, "😀" * 300]
    df = one_col(spark, texts)
    rows = df.select("v", truncate_utf8(F.col("v"), 1000).alias("t")).collect()
    for r in rows:
        if r.v is None:
            assert r.t is None
            continue
        want = r.v
        while len(want.encode("utf-8")) > 1000:
            want = want[:-1]
        assert r.t == want


def test_mailbox_address(spark):
    cases = [("Ann <ANN@X.example>", "ann@x.example"), (" a@x.example ", "a@x.example"),
             ('"B, C" <b@y.example> ', "b@y.example"), ("noaddress", None), ("<>", None),
             (None, None), ("A <a@x> <b@y>", "b@y")]
    df = one_col(spark, [c for c, _ in cases])
    got = {r.v: r.a for r in df.select("v", mailbox_address(F.col("v")).alias("a")).collect()}
    for text, want in cases:
        assert got[text] == want, text
