import base64
import datetime as dt
import gzip
import hashlib
import io

from feedcheck.llm import warc

SCHEMA = "page_id long, url string, payload binary, digest string"
DAY = dt.datetime(2025, 1, 1)


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def archived(spark, rows, folder, **options):
    files = warc.write_warc(spark.createDataFrame(rows, SCHEMA), str(folder), DAY, **options)
    return files, warc.read_warc(spark, str(folder)).collect()


def test_round_trip_with_revisits_and_odd_rows(spark, tmp_path):
    # Made-up pages: equal payloads, an id with two payloads, missing values, line breaks in a url.
    rows = [
        (1, "http://a.test/\r\nX: y", b"same", None), (2, "http://b.test/", b"same", "d"), (9, None, b"same", None),
        (5, "http://c.test/", b"alone", None), (5, "http://c.test/", b"same", None), (None, "http://d.test/", b"same", None),
        (3, "http://e.test/", None, None), (4, "http://f.test/é", b"\r\n\r\n\x00" * 500_000, None), (9, None, b"same", None),
    ]
    _, found = archived(spark, rows, tmp_path)
    want = []
    for page_id, _, payload, _ in rows:
        payload = payload or b""
        refers_to = 9 if payload == b"same" and page_id not in (9, None) else None
        want.append((page_id, len(payload), sha1(payload), refers_to, None if refers_to else payload))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.problem is None and r.record_type == ("revisit" if r.refers_to else "response") for r in found)
    assert all("\r" not in (r.url or "") for r in found)


def test_small_payloads_are_not_shared_and_files_are_closed(spark, tmp_path):
    rows = [(i, None, b"tiny" if i % 2 else b"a longer payload", None) for i in range(20)]
    files, found = archived(spark, rows, tmp_path, min_bytes=5, file_bytes=1)
    assert files.count() == 20
    assert sorted(r.page_id for r in found if r.record_type == "response") == [*range(1, 18, 2), 18, 19]


def test_empty_table(spark, tmp_path):
    files, found = archived(spark, [], tmp_path)
    assert files.count() == 0 and found == []


def test_every_record_is_a_gzip_member():
    data = warc.record(1, "http://a.test/", b"body", None, "2025-01-01T00:00:00Z")
    assert gzip.decompress(data).endswith(b"\r\n\r\nbody\r\n\r\n")


def test_damage_is_reported_after_the_records_before_it():
    one, two = (warc.record(i, None, b"x" * 5000, None, "2025-01-01T00:00:00Z") for i in (1, 2))
    for rest in (two[:-20], b"no archive", two[:40] + b"\xff" * 8 + two[48:]):
        first, last = list(warc.records(io.BytesIO(one + rest)))
        assert first[0] == 1 and first[7] is None and "unreadable" in last[7]
    forged = gzip.compress(gzip.decompress(one).replace(b"x" * 5000, b"y" * 5000))
    (only,) = warc.records(io.BytesIO(forged))
    assert only[0] == 1 and "digest" in only[7]


def test_records_may_end_anywhere_in_what_is_read_at_once(monkeypatch):
    data = b"".join(warc.record(i, "http://a.test/", b"body %d" % i * i, None, "2025-01-01T00:00:00Z") for i in range(9))
    for piece in (1, 2, 3, 7, 64, 1000):
        monkeypatch.setattr(warc, "PIECE", piece)
        found = list(warc.records(io.BytesIO(data)))
        assert [(r[0], r[6], r[7]) for r in found] == [(i, b"body %d" % i * i, None) for i in range(9)]
