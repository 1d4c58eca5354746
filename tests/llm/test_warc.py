import gzip
import random
import tempfile

from pyspark.sql import functions as F

from shopcast.llm.warc import digest, page_record, read_archives, salvage, write_pages

DATE = "2000-01-01T00:00:00Z"


def records(n):
    rng = random.Random(1)
    return [page_record(i, f"http://example.com/{i}", rng.randbytes(rng.randrange(400)), None, False, DATE)
            for i in range(n)]


def ids(found):
    return [f.headers.get("warc-record-id") for f in found if not f.problem]


def covered(found, data):
    """Every byte belongs to one record or gap."""
    at = 0
    for f in found:
        assert f.offset == at
        at += f.length
    assert at == len(data)


def test_intact_archives():
    for parts in (records(20), [gzip.compress(r) for r in records(20)]):
        found = list(salvage(b"".join(parts)))
        assert ids(found) == [f"<urn:page:{i}>" for i in range(20)]
        covered(found, b"".join(parts))
    assert len(ids(salvage(gzip.compress(b"".join(records(5)))))) == 5
    assert list(salvage(b"")) == []


def test_records_after_damage_are_recovered():
    """The archives are damaged on purpose: changed, missing and added bytes."""
    rng = random.Random(2)
    for pack in (bytes, gzip.compress):
        for _ in range(60):
            parts = [pack(r) for r in records(12)]
            hurt = rng.randrange(12)
            own, at = parts[hurt], rng.randrange(15 if pack is gzip.compress else 0, len(parts[hurt]) - 8)
            parts[hurt] = rng.choice([own[:at], own[:at] + bytes([own[at] ^ 255]) + own[at + 1:],
                                      own[:at] + b"WARC/1.1\r\n\x1f\x8b\x08" + own[at:]])
            data = b"".join(parts)
            found = list(salvage(data))
            covered(found, data)
            assert set(ids(found)) >= {f"<urn:page:{i}>" for i in range(12) if i != hurt}


def test_gaps_are_logged():
    """The second record of three has one changed byte in its payload."""
    for pack in (bytes, gzip.compress):
        parts = [pack(page_record(i, None, b"payload" * 40, None, False, DATE)) for i in range(3)]
        parts[1] = parts[1][:-20] + bytes([parts[1][-20] ^ 1]) + parts[1][-19:]
        found = list(salvage(b"".join(parts)))
        assert [(f.offset, f.length, bool(f.problem)) for f in found] == [
            (0, len(parts[0]), False), (len(parts[0]), len(parts[1]), True),
            (len(parts[0] + parts[1]), len(parts[2]), False)]


def test_round_trip(spark):
    rows = [(i, f"http://x/{i}\n", f"<p>ü {i % 50}</p>" * (i % 7), "x") for i in range(300, 0, -1)]
    rows += [(None, None, None, None), (900, None, "", None), (901, "u", "only one", None), (901, "u", "only one", None),
             (None, "u", "no id", None), (902, "u", "<b>" * 6_000_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    write_pages(pages, folder)
    got = read_archives(spark, folder).collect()
    assert len(got) == len(rows) and not any(r.problem for r in got)
    first = {}
    for page_id, _, html, _ in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html, _ in rows:
        data, low = (html or "").encode(), first.get(html or "")
        revisit = low is not None and low != page_id
        expected.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if revisit else "response",
                         f"urn:page:{low}" if revisit else None, len(data), digest(data), None if revisit else data))
    fields = ("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")

    def key(row):
        return tuple(map(str, row[:3]))

    assert sorted([tuple(r[f] if f != "payload" or r[f] is None else bytes(r[f]) for f in fields) for r in got],
                  key=key) == sorted(expected, key=key)


def test_empty_table_and_short_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    for rows, types in ((pages.limit(0), []), (pages, ["response"] * 3 + ["revisit"])):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
        write_pages(rows, folder, shortest=3)
        assert [r[0] for r in read_archives(spark, folder).select("record_type").orderBy(F.col("record_id")).collect()
                ] == types


def test_files_are_bounded_by_bytes(spark, monkeypatch):
    """Random letters hardly compress: 60 pages of some 7 KB and one of 70 KB."""
    monkeypatch.setattr("shopcast.llm.warc.FILE_BYTES", 20_000)
    rng = random.Random(3)
    rows = [(i, "u", "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000 if i == 30 else 10_000))) for i in range(61)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    sizes = sorted(r[0] for r in spark.read.format("binaryFile").load(folder).select("length").collect())
    assert len(sizes) > 20 and sizes[-2] <= 20_000 < sizes[-1]
    got = {r.record_id: bytes(r.payload).decode() for r in read_archives(spark, folder).collect()}
    assert got == {f"urn:page:{i}": html for i, _, html in rows}
