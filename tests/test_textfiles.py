"""Delivered text files read in splits, against Python's csv module."""

import csv
import io
import random

import pytest

from feedcheck.runtime import materialize, sql_conf
from feedcheck.sources import textfiles
from feedcheck.sources.textfiles import read_lines, read_records, read_rows
from tests.test_plans import plan_text


def made_up_files(folder):
    """Files of odd lines made up for the test; returns their bytes by relative path."""
    rng = random.Random(3)
    files = {"empty.csv": b"", "a b+c%20é/one line.csv": b"only", "bom.csv": b"\xef\xbb\xbfx;y\n1;2\n", "open.csv": b'a;"b\nc\nd'}
    for n in range(6):
        text = "".join(rng.choice(['"', '"', ";", "\n", "a", '"a\n"', 'b"c', '""', "\r\n"]) for _ in range(300))
        files[f"random/{n}.csv"] = text.encode()
    files["long.csv"] = ("h;i\n" + 'x;"' + "long\n" * 3000 + '"\n' + "1;2\n" * 50).encode()
    for path, data in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(data)
    return files


@pytest.mark.parametrize("split", [700, 100_000])
def test_lines_and_records_do_not_depend_on_splits(spark, tmp_path, split):
    files = made_up_files(tmp_path)
    with sql_conf(spark, spark__sql__files__maxPartitionBytes=str(split), spark__sql__files__openCostInBytes="100"):
        lines = read_lines(spark, str(tmp_path))
        found = sorted((r.path, r.line_no, r.byte_offset, bytes(r.raw)) for r in lines.collect())
        records = sorted((r.path, r.line_no, bytes(r.raw)) for r in read_records(lines).collect())
    want, want_records = [], []
    for path, data in files.items():
        at = 3 if data.startswith(b"\xef\xbb\xbf") else 0
        for n, line in enumerate(data[at:].removesuffix(b"\n").split(b"\n") if data else [], 1):
            want.append((path, n, 0 if n == 1 else at, line))
            at += len(line) + 1
        text = data.decode("utf-8-sig")
        # The csv module ends records at lone carriage returns too, so they are hidden from it.
        source = iter([line + "\n" for line in text.replace("\r", "\x01").removesuffix("\n").split("\n")] if data else [])
        taken, reader = [], csv.reader((taken.append(line) or line for line in source), delimiter=";")
        number = 1
        for _ in reader:
            want_records.append((path, number, "".join(taken).removesuffix("\n").replace("\x01", "\r").encode()))
            number += len(taken)
            taken.clear()
    assert found == sorted(want)
    assert records == sorted(want_records)


def test_records_do_not_depend_on_batches(spark, tmp_path):
    made_up_files(tmp_path)
    lines = read_lines(spark, str(tmp_path))
    want = sorted(tuple(r) for r in read_records(lines).collect())
    with sql_conf(spark, spark__sql__execution__arrow__maxRecordsPerBatch="7"):
        assert sorted(tuple(r) for r in read_records(lines).collect()) == want


def test_lines_are_written_once_and_stay_where_they_are_read(spark, tmp_path, monkeypatch):
    made_up_files(tmp_path)
    written = []
    monkeypatch.setattr(textfiles, "materialize", lambda df, name: written.append(df) or materialize(df, name))
    read_rows(spark, str(tmp_path), ("h", "i"))
    plans = [plan_text(df) for df in written if "raw" in df.columns]
    assert len(plans) == 1
    assert "hashpartitioning" not in plans[0]


def test_rows_are_bound_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('city;x;amount\r\n"São\nPaulo; ""SP""";1;\r\n\r\n;2;"3\r"\r\n'.encode("cp1252"))
    (tmp_path / "b.csv").write_bytes("amount\n é\n".encode())
    rows = sorted(tuple(r) for r in read_rows(spark, str(tmp_path), ("amount", "city")).collect())
    assert rows == [("a.csv", 2, None, 'São\nPaulo; "SP"'), ("a.csv", 5, "3\r", None), ("b.csv", 2, " é", None)]


def test_no_files(spark, tmp_path):
    assert read_rows(spark, str(tmp_path), ("a",)).collect() == []
