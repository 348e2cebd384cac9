"""Unpacking landed archives. The archive is made up for the test."""

from __future__ import annotations

import gzip
import io
import zipfile

import pyarrow as pa

from netpulse.sources.files import _members


def test_members_are_unpacked_one_at_a_time():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("a/id=1.json", b"one")
        zf.writestr("__MACOSX/._a", b"system entry")
        zf.writestr("a/id=2.json.gz", gzip.compress(b"two"))
    found = list(_members(iter([pa.RecordBatch.from_pydict({"path": ["x.zip", "y.zip"], "content": [packed.getvalue()] * 2})])))
    assert [b.num_rows for b in found] == [1] * 4
    assert [tuple(b.to_pylist()[0].values()) for b in found[2:]] == [("y.zip", "a/id=1.json", "1", b"one"), ("y.zip", "a/id=2.json", "2", b"two")]
