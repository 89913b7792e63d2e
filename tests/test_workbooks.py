"""Workbooks built by hand for the test, with what other programs write: shared strings, gaps, escapes."""

import zipfile

from feedcheck.sources.workbooks import read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(path, sheet, shared=""):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="b" r:id="r2"/><sheet name="a" r:id="r1"/></sheets></workbook>')
        link = '<Relationship Id="{}" Target="{}"/>'
        rels = link.format("r1", "worksheets/other.xml") + link.format("r2", "/xl/worksheets/first.xml")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/worksheets/first.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")


def test_cells_of_all_kinds(spark, tmp_path):
    sheet = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>b</t></is></c></row>'
        '<row r="3"><c r="A3"><v>007</v></c><c r="C3" t="str"><v> x_x000D_\n</v></c><c r="E3"><v>1</v></c></row>'
        '<row r="6"><c r="C6" t="s"><v>1</v></c></row><row r="7"/>'
    )
    shared = "<si><t>a</t></si><si><r><t>rich </t></r><r><t>_x005F_x000D_ é</t></r><rPh><t>hint</t></rPh></si>"
    workbook(tmp_path / "in/One.XLSX", sheet, shared)
    workbook(tmp_path / "none.xlsx", "")
    workbook(tmp_path / "head.xlsx", '<row><c t="inlineStr"><is><t>a</t></is></c></row>')
    (tmp_path / "notes.txt").write_text("no workbook")
    rows = sorted(tuple(r) for r in read_workbooks(spark, str(tmp_path), ("b", "a", "missing")).collect())
    assert [r[:2] for r in rows] == [("in/One.XLSX", n) for n in range(1, 6)]
    assert [r[2:] for r in rows] == [(" x\r\n", "007", None), (None,) * 3, (None,) * 3, ("rich _x000D_ é", None, None), (None,) * 3]


def test_folder_without_workbooks(spark, tmp_path):
    assert read_workbooks(spark, str(tmp_path), ("a",)).collect() == []


def test_small_workbooks_share_a_task(spark, tmp_path):
    for n in range(20):
        cells = "".join(f'<row><c t="inlineStr"><is><t>{n}-{i}</t></is></c></row>' for i in range(9000))
        workbook(tmp_path / f"{n:02}.xlsx", '<row><c t="inlineStr"><is><t>a</t></is></c></row>' + cells)
    rows = read_workbooks(spark, str(tmp_path), ("a",))
    assert rows.rdd.getNumPartitions() < 20
    assert sorted(map(tuple, rows.collect())) == [(f"{n:02}.xlsx", i + 1, f"{n}-{i}") for n in range(20) for i in range(9000)]
