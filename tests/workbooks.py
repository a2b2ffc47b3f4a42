"""Workbooks for the tests."""

import zipfile
from xml.sax.saxutils import escape


def column(n):
    """Letters of a zero-based column: A, B, ... Z, AA, ..."""
    return (column(n // 26 - 1) if n >= 26 else "") + chr(65 + n % 26)


def write_workbook(path, rows):
    """An .xlsx file with one sheet of text cells; None leaves a cell out."""
    shared = sorted({v for r in rows for v in r if v is not None})
    idx = {v: i for i, v in enumerate(shared)}
    sheet = "".join(
        f'<row r="{i + 1}">' + "".join(
            f'<c r="{column(j)}{i + 1}" t="s"><v>{idx[v]}</v></c>' for j, v in enumerate(r) if v is not None)
        + "</row>" for i, r in enumerate(rows))
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{m}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="Answers" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                    'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{m}">' + "".join(
            f"<si><t>{escape(v)}</t></si>" for v in shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{m}"><sheetData>{sheet}</sheetData></worksheet>')
