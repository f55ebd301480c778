"""Reading export files: quoting, doubled quotes, newlines, blank lines and workbook cells."""

import io
import zipfile

from phonelake.sources.files import read_first_sheet, scan_csv, scan_xlsx


def test_csv_quotes_and_newlines(spark, scratch):
    # Made-up export content for the test.
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('Messenger,Time,Sender,Text\nA,"Jan 5, 3:07 PM",+0123,"say ""hi""\nthere"\nB,,"",x\n\nC,t,s\n')
    rows = [tuple(r.cells) for r in scan_csv(spark, [f"{scratch}/a.csv"]).orderBy("line_no").collect()]
    assert rows == [
        ("A", "Jan 5, 3:07 PM", "+0123", 'say "hi"\nthere'),
        ("B", None, None, "x"),
        ("C", "t", "s", None),
    ]


def test_wide_csv_files_keep_every_cell(spark, scratch):
    # Made-up export with 500 columns, one row longer than the header and one that is empty but for quotes.
    with open(f"{scratch}/wide.csv", "w") as f:
        f.write(",".join(f"c{k}" for k in range(500)) + "\n" + ",".join("x" * 501) + '\n""\n')
    rows = scan_csv(spark, [f"{scratch}/wide.csv"], header_rows=True).orderBy("line_no").collect()
    assert [len(r.cells) for r in rows] == [500, 501, 500]
    assert rows[0].cells[499] == "c499" and set(rows[1].cells) == {"x"} and set(rows[2].cells) == {None}


def _workbook(sheet_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="B" sheetId="2" r:id="r2"/>'
            '<sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        sis = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sis}</sst>')
    return buf.getvalue()


def test_first_sheet_cells(spark, scratch):
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Text</t></is></c></row>'
        '<row r="2"><c r="A2"><v>45</v></c><c r="C2"><v>1.5</v></c></row>'
    )
    content = _workbook(sheet, ["Call Type", "Time"])
    assert read_first_sheet(content) == [["Call Type", "Time", "Text"], ["45", None, "1.5"]]
    with open(f"{scratch}/w.xlsx", "wb") as f:
        f.write(content)
    rows = scan_xlsx(spark, [f"{scratch}/w.xlsx"]).collect()
    assert [(r.line_no, list(r.header), list(r.cells)) for r in rows] == [(1, ["Call Type", "Time", "Text"], ["45", None, "1.5"])]
