"""The earliest of equal records passes unchanged; the records are made up for the test."""

from __future__ import annotations

import pandas as pd
import pytest

from mailsift.streaming.topic_dedup import COLUMNS, earliest_row, keep_first


class NewGroup:
    exists = False

    def update(self, value):
        self.value = value


@pytest.mark.parametrize("offsets", [[[7]], [[9, 7], [8]], [[], [8], [7, 9]]])
def test_the_earliest_record_keeps_its_types(offsets):
    at = pd.Timestamp("2024-05-01")
    kinds = {"topic_partition": "int32", "topic_offset": "int64", "record_key": "int64", "log_ts": "datetime64[ns]"}
    chunks = [pd.DataFrame([(0, o, 1, at, "{}") for o in part], columns=COLUMNS).astype(kinds) for part in offsets]
    (kept,) = keep_first((1,), iter(chunks), NewGroup())
    assert kept.topic_offset.tolist() == [7] and kept.dtypes[list(kinds)].astype(str).to_dict() == kinds


def test_no_rows_have_no_earliest():
    assert earliest_row(iter([]), ["topic_offset"]) is None
