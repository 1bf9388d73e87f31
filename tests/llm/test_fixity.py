"""The archive audit against the bytes of the files; all damage is made up by the tests."""

import glob
import os
import re

import pytest

from nocturne.llm import fixity


@pytest.fixture
def copies(spark, tmp_path):
    """Two equal archives of odd pages, with a body that itself looks like a record."""
    rows = [(i, f"http://a.example/{i}", "é<p>text</p>\r\n\r\n" * (i % 40), "x", 1) for i in range(300)]
    rows += [(300, None, None, "x", 1), (None, "u\r\nv", "", "x", 1), (301, "u", "WARC/1.1\r\nin a page", "x", 1),
             (302, "u", "long " * 300_000, "x", 1), (1, "http://a.example/1", "again", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string, offset int").repartition(3)
    paths = [str(tmp_path / name) for name in "ab"]
    records = fixity.page_records(pages, "2024-05-01T00:00:00Z")
    for path in paths:
        fixity.write_records(records, path, "none")
    return paths


def _files(path):
    return sorted(glob.glob(f"{path}/part-*"))


def _overwrite(name, data):
    """Damage that came without an error of the disk: the checksum beside the file goes too."""
    folder, base = os.path.split(name)
    os.remove(os.path.join(folder, f".{base}.crc"))
    with open(name, "wb") as f:
        f.write(data)


def _marks(data):
    return [m.start() for m in re.finditer(rb"WARC/1\.", data)]


def test_offsets_and_lengths_cover_every_byte(spark, copies):
    got = sorted((r.file, r.offset, r.n_bytes) for r in fixity.record_hashes(spark, copies[0]).collect())
    want = []
    for name in _files(copies[0]):
        data = open(name, "rb").read()
        starts = _marks(data)
        want += [(re.search(r"part-\d+", name)[0] + "-c000.txt", a, b - a)
                 for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]
    assert got == sorted(want)


def test_equal_and_empty_copies_do_not_differ(spark, copies):
    assert fixity.audit_copies(spark, *copies).isEmpty()
    nothing = fixity.record_hashes(spark, copies[0]).limit(0)
    assert fixity.differing_records(nothing, nothing).isEmpty()


def test_damage_is_located(spark, copies):
    name = _files(copies[1])[0]
    data = bytearray(open(name, "rb").read())
    starts = _marks(data)
    hit = {starts[0]: 40, starts[5]: 60, starts[-1]: 30}
    for start, shift in hit.items():
        data[start + shift] ^= 0xFF
    lost = starts[9]
    data[lost] = 0
    _overwrite(name, data)
    got = {(r.offset, r.change) for r in fixity.audit_copies(spark, *copies).collect()}
    # Without its start mark a record belongs to the one before it.
    assert got == {(s, "changed") for s in [*hit, starts[8]]} | {(lost, "missing")}


def test_lost_files_and_cut_ends_are_found(spark, copies):
    first = _files(copies[1])[0]
    data = open(first, "rb").read()
    starts = _marks(data)
    _overwrite(first, data[:starts[-2]])
    gone = fixity.audit_copies(spark, *copies).collect()
    assert {(r.offset, r.change, r.right_bytes) for r in gone} == {(s, "missing", None) for s in starts[-2:]}
    swapped = fixity.audit_copies(spark, *reversed(copies)).collect()
    assert {(r.offset, r.change) for r in swapped} == {(s, "extra") for s in starts[-2:]}


def test_moved_records_are_not_taken_for_damage(spark, copies):
    name = _files(copies[1])[0]
    data = open(name, "rb").read()
    starts = _marks(data)
    records = [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]
    other = list(records)
    other[3] = b""
    other[10] += records[10]
    other[20] = records[20][:-7] + b"\r\n\r\n"
    other[30] = records[30].replace(b"Content-Type", b"Content-Typo")
    _overwrite(name, b"".join(other))
    got = [(r.offset, r.change, r.left_bytes, r.right_bytes) for r in fixity.audit_copies(spark, *copies).collect()]
    doubled = sum(map(len, other[:10])) + len(records[10])
    want = [(starts[3], "missing", len(records[3]), None), (doubled, "extra", None, len(records[10])),
            (starts[20], "changed", len(records[20]), len(other[20])),
            (starts[30], "changed", len(records[30]), len(other[30]))]
    assert sorted(got) == sorted(want)
