"""Inputs that the sample tables do not contain; all mail and records here are made up."""

from __future__ import annotations

import re
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mailsift.functions.addresses import mailbox_address
from mailsift.functions.records import SUMMARY_RECORD_SCHEMA, json_object_fields


def test_only_single_json_objects_are_records(spark):
    bad = ['{"to":"a"} x', '{"to":"a"}{"to":"b"}', '{"to":"a"},{"to":"b"}', "{'to':'a'}", "", "  ", "7", '"a"', "null",
           '[{"to":"a"}]', '{"to":', '{"to":"a"}]x', '{"to":"a"}]', '{"to":"a"},{}]', '{"to":"a"}]}', '{"polarity":NaN}',
           '{"polarity":-Infinity}']
    good = {'{"to":"a","polarity":"0.5"}': ("a", 0.5), ' {"to":["a"],"polarity":"high"} ': ('["a"]', None),
            '{"polarity":1.0E-4}': (None, 1e-4), "{}": (None, None)}
    rows = spark.createDataFrame([(x,) for x in [*bad, *good, None]], "text string").select(
        "text", *json_object_fields(F.col("text"), SUMMARY_RECORD_SCHEMA)).collect()
    for r in rows:
        if r.text in good:
            assert (r.to, r.polarity, r.corrupt_record) == (*good[r.text], None)
        else:
            assert r.to is None and r.corrupt_record == r.text


def part(kind, text, more=""):
    return f"Content-Type: {kind}\r\n{more}\r\n{text}\r\n"


def multipart(kind, *parts, mark="x"):
    inner = "".join(f"--{mark}\r\n{p}" for p in parts)
    return f'Content-Type: multipart/{kind}; boundary="{mark}"\r\n\r\n{inner}--{mark}--\r\n'


def test_addresses(spark):
    given = {"x <a@b> <c": "a@b", "\tA@b \r\n": "a@b", "n <a@b> <c@d>": "c@d", "<a>": None, None: None}
    rows = spark.createDataFrame([(x,) for x in given], "s string").select("s", mailbox_address(F.col("s")).alias("a"))
    assert {r.s: r.a for r in rows.collect()} == given
