"""Delivered workbooks (.xlsx): the first sheet as strings, by a data source of its own.

A workbook is a zip archive and cannot be split, so a partition is one large workbook or several
small ones. Sheets are parsed as streams and rows are handed on in small batches, so a task holds
a batch and a workbook's shared strings, however many or long its rows are. The first sheet row is
the header; data rows are numbered from 1. Cells are kept as their stored text, date serials
included.
"""

from __future__ import annotations

import fnmatch
import json
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_CELL, _VALUE, _INLINE, _TEXT = (_MAIN + tag for tag in ("c", "v", "is", "t"))
_OFFICE = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")  # how strings hold characters that XML cannot
BATCH_CHARS = 4_000_000
PARSED_BYTES = 1 << 18  # of a sheet at a time
PARTITION_BYTES = 1 << 20  # of small workbooks read by one task


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(item: ET.Element) -> str:
    """The text of a string item, without phonetic hints."""
    if len(item) == 1 and item[0].tag == _TEXT:
        return _unescaped(item[0].text or "")
    parts = []
    for part in item:
        if part.tag == _TEXT:
            parts.append(part.text or "")
        elif part.tag == _MAIN + "r":
            parts += [t.text or "" for t in part if t.tag == _TEXT]
    return _unescaped("".join(parts))


def _elements(archive: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one tag, which are siblings, each dropped once it has been used."""
    builder = ET.TreeBuilder()
    top, above = builder.start("file", {}), None
    parser = ET.XMLParser(target=builder)

    def taken(end: int | None) -> Iterator[ET.Element]:
        found = above[:end]
        del above[:end]
        return (e for e in found if e.tag == _MAIN + tag)

    with archive.open(name) as source:
        while data := source.read(PARSED_BYTES):
            parser.feed(data)
            if above is None:
                above = top.find(f".//{_MAIN}{tag}/..")
            if above is not None:
                yield from taken(-1)  # the last may not have been read to its end
    builder.end("file")
    parser.close()
    if above is not None:
        yield from taken(None)


def _first_sheet(archive: zipfile.ZipFile) -> str:
    sheet = ET.fromstring(archive.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    for link in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels")).findall(f"{_PACKAGE}Relationship"):
        if link.get("Id") == sheet.get(f"{_OFFICE}id"):
            return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
    return "xl/worksheets/sheet1.xml"


def sheet_rows(source) -> Iterator[list[str]]:
    """The first sheet's rows as lists of cell texts ('' for empty or skipped cells).

    Rows without cells count, also those that the file leaves out between others.
    """
    with zipfile.ZipFile(source) as archive:
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared = [_text(item) for item in _elements(archive, "xl/sharedStrings.xml", "si")]
        number = None
        for row in _elements(archive, _first_sheet(archive), "row"):
            at = int(row.get("r") or (number or 0) + 1)
            for _ in range(at - (at if number is None else number + 1)):
                yield []
            number, cells = at, []
            for cell in row:
                if cell.tag != _CELL:
                    continue
                if letters := cell.get("r", "").rstrip("0123456789"):
                    cells += [""] * (_column_index(letters) - len(cells))
                cells.append(_cell_text(cell, shared))
            yield cells


def _cell_text(cell: ET.Element, shared: list[str]) -> str:
    kind, value = cell.get("t"), ""
    for part in cell:
        if part.tag == _INLINE and kind == "inlineStr":
            return _text(part)
        if part.tag == _VALUE and kind != "inlineStr":
            value = part.text or ""
            break
    if kind == "s" and value:
        return shared[int(value)]
    return _unescaped(value) if kind == "str" else value


class Workbooks(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, glob: str, columns: list[str]):
        self.folder, self.glob, self.columns = folder, glob, columns

    def partitions(self) -> list[Workbooks]:
        store, root = fs.FileSystem.from_uri(self.folder)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {f.path[len(root.rstrip("/")) + 1 :]: f.size for f in files if f.type == fs.FileType.File}
        groups, size = [], PARTITION_BYTES
        for path in sorted(p for p in sizes if fnmatch.fnmatchcase(p.rsplit("/", 1)[-1].lower(), self.glob)):
            if size + sizes[path] > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += sizes[path]
        return [Workbooks(g) for g in groups]

    def read(self, partition: Workbooks | None) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(self.folder)
        for path in partition.value if partition else []:  # none if there is no workbook at all
            with store.open_input_file(f"{root}/{path}") as source:
                yield from self._batches(path, sheet_rows(source))

    def _batches(self, path: str, rows: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        header = next(rows, [])
        places = [header.index(c) if c in header else None for c in self.columns]
        names = ["path", "line_no", *self.columns]
        types = [pa.string(), pa.int64(), *[pa.string() for _ in places]]

        def batch(last: int) -> pa.RecordBatch:
            cells = [[None if at is None or at >= len(r) else r[at] or None for r in held] for at in places]
            columns = [[path] * len(held), range(last - len(held) + 1, last + 1), *cells]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        held, size, number = [], 0, 0
        for number, fields in enumerate(rows, 1):
            held.append(fields)
            size += sum(map(len, fields)) + 20 * len(names)
            if size >= BATCH_CHARS:
                yield batch(number)
                held, size = [], 0
        if held:
            yield batch(number)


class WorkbookSource(DataSource):
    """``spark.read.format("workbook").option("columns", '["a", "b"]').load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def _columns(self) -> list[str]:
        return json.loads(self.options["columns"])

    def schema(self) -> T.StructType:
        fields = [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
        return T.StructType(fields + [T.StructField(c, T.StringType()) for c in self._columns()])

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options["path"], self.options.get("glob", "*.xlsx"), self._columns())


def read_workbooks(spark: SparkSession, folder: str, columns: tuple[str, ...], glob: str = "*.xlsx") -> DataFrame:
    """Data rows of every workbook below ``folder`` as ``path, line_no`` and ``columns``.

    ``path`` is relative to ``folder``, ``line_no`` the row's place below the header from 1, and
    each column the cell under its name, null if it is empty or the sheet has no such column.
    ``glob`` is compared with file names in lower case.
    """
    spark.dataSource.register(WorkbookSource)
    return spark.read.format("workbook").option("glob", glob).option("columns", json.dumps(columns)).load(folder)
