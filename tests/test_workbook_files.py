"""Raw .xlsx uploads read as cells, and tables written as .xlsx files. Workbooks are made
up for the tests, damaged ones included."""

import datetime as dt
import io
import threading
import zipfile

import pytest

from tagwright.functions.text import WordLists
from tagwright.operators import bayes
from tagwright.plans import export_jobs
from tagwright.sources import workbook_files as W
from tagwright.sources import xlsx
from tagwright.sources.tables import SCHEMAS

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], texts: str = "") -> bytes:
    """A workbook whose parts are numbered against the order of its sheets."""
    buffer, n = io.BytesIO(), len(sheets)
    listed = "".join(f'<sheet name="{name}" sheetId="{k}" r:id="r{k}"/>' for k, name in enumerate(sheets))
    related = "".join(
        f'<Relationship Id="r{k}" Type="{RELS}/worksheet" Target="/book/sheets/s{n - k}.xml"/>' for k in range(n)
    )
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("_rels/.rels", f'<Relationships><Relationship Id="a" Type="{RELS}/officeDocument" Target="book/main.xml"/></Relationships>')
        z.writestr("book/main.xml", f'<workbook {MAIN} xmlns:r="{RELS}"><sheets>{listed}</sheets></workbook>')
        z.writestr("book/_rels/main.xml.rels", f'<Relationships>{related}<Relationship Id="t" Type="{RELS}/sharedStrings" Target="texts.xml"/></Relationships>')
        z.writestr("book/texts.xml", f"<sst {MAIN}>{texts}</sst>")
        for k, rows in enumerate(sheets.values()):
            z.writestr(f"book/sheets/s{n - k}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return buffer.getvalue()


TEXTS = (
    '<si><t xml:space="preserve">  Why?\n </t></si>'
    "<si><r><t>run</t></r><r><rPr><b/></rPr><t>ning</t></r><rPh sb='0' eb='1'><t>hint</t></rPh></si><si><t>日本 &amp; é_x000D_</t></si>"
)
ROWS = (
    '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" s="4"/><c r="AB2"><v>1.0</v></c></row>'
    '<row><c t="s"><v>1</v></c><c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>'
    '<row r="9"><c r="A9" t="str"><f>A1</f><v></v></c><c r="B9"><f>1/0</f></c><c r="C9" t="e"><f>1/0</f><v>#DIV/0!</v></c>'
    '<c r="D9" t="b"><v>1</v></c><c r="E9" t="s"><v>2</v></c></row>'
)
CELLS = [
    (2, 1, "s", "  Why?\n "), (2, 28, "n", "1.0"), (3, 1, "s", "running"), (3, 2, "inlineStr", "inline"),
    (9, 1, "str", ""), (9, 2, "n", None), (9, 3, "e", "#DIV/0!"), (9, 4, "b", "1"), (9, 5, "s", "日本 & é\r"),
]


def test_cells_of_uploads(spark, scratch):
    whole = workbook({"Notes": "<row r='1'><c r='A1'><v>7</v></c></row>", "Answers": ROWS, "Empty": ""}, TEXTS)
    missing = workbook({"One": "<row r='1'><c r='A1'><v>7</v></c></row>", "Two": '<row><c t="s"><v>9</v></c></row>'}, TEXTS)
    uploads = [
        (1, "a_Final.xlsx", whole), (2, "cut.xlsx", whole[:-40]), (3, "locked.xlsx", bytes.fromhex("d0cf11e0a1b11ae1") + bytes(600)),
        (4, "~$a_Final.xlsx", b"x" * 165), (5, "missing text.xlsx", missing), (6, "empty.xlsx", b""), (7, "none.xlsx", None),
        (8, "bad part.xlsx", workbook({"One": "<row><c></row>"}, TEXTS)), (9, "copy.xlsx", whole),
    ]
    files = spark.createDataFrame(uploads, "workbook_id long, file_name string, content binary")
    cells, unreadable = W.read_uploads(files, scratch)
    found = sorted((tuple(r) for r in cells.collect()), key=lambda r: r[:2] + r[3:5])
    one = [("Notes", 1, (1, 1, "n", "7")), *(("Answers", 2, c) for c in CELLS)]
    assert found == [(k, no, name, *cell) for k in (1, 9) for name, no, cell in one]
    reasons = {r.workbook_id: r.reason for r in unreadable.collect()}
    assert sorted(reasons) == [2, 3, 5, 6, 7, 8] and all(reasons.values())
    assert "encrypted" in reasons[3] and "shared text" in reasons[5]


def test_written_tables_come_back(spark, scratch):
    """Rollover to further files, long texts, odd characters and label names."""
    long_text = "word " * 9000
    rows = [("b\r\n\t\x07 _x0041_ <&>", [1, None, 3]), (long_text, [0, 0, 0]), ("", [None] * 3), ("Zürich 日本😀 ", [5, 6, 7]), ("a", [1, 1, 1])]
    table = spark.createDataFrame(rows, "response string, values array<long>")
    header = ["response", "Pay.1", "Pay", "pay"]
    files = W.write_table(table, header, f"{scratch}/out", rows_per_sheet=2).collect()
    assert sorted((f.part, f.n_rows) for f in files) == [(1, 2), (2, 2), (3, 1)]
    cells = {}
    for r in W.read_folder(spark, f"{scratch}/out", f"{scratch}/read").collect():
        assert r.sheet_no == 1 and r.cell_type == ("n" if r.row_no > 1 and r.col_no > 1 else "inlineStr")
        cells[r.part, r.row_no, r.col_no] = r.value
    ordered, expected = sorted(rows), {}
    for part in (1, 2, 3):
        for row_no, line in enumerate([header, *([t, *v] for t, v in ordered[2 * part - 2 : 2 * part])], 1):
            expected |= {(part, row_no, c): str(v) for c, v in enumerate(line, 1) if v is not None}
    assert cells == expected


def test_tables_are_written_at_the_same_time(spark, scratch, monkeypatch):
    """Each table waits for the others to begin; one after the other they would never end."""
    begun, write = threading.Barrier(2, timeout=60), export_jobs.write_table

    def waiting(*arguments):
        begun.wait()
        return write(*arguments)

    monkeypatch.setattr(export_jobs, "write_table", waiting)
    table = spark.createDataFrame([("a", [1])], "response string, values array<long>")
    files = export_jobs.export_workbooks({"one": (table, ["Pay"]), "two": (table, ["Food"])}, scratch)
    assert sorted((f.workbook, f.part, f.n_rows) for f in files.collect()) == [("one", 1, 1), ("two", 1, 1)]


def test_cells_with_prefixed_names_and_hints():
    rows = (
        f'<x:row xmlns:x="{MAIN[7:-1]}" r="4"><x:c r="B4" t="inlineStr"><x:is> <x:r><x:t>a</x:t></x:r> <x:rPh><x:t>hint</x:t></x:rPh>'
        '<x:t>b</x:t></x:is></x:c><x:c t="n"><x:v>1<!-- -->2</x:v></x:c><x:c/></x:row>'
    )
    assert list(xlsx.cells(workbook({"One": rows}), 1)) == [(4, 2, "inlineStr", "ab"), (4, 3, "n", "12")]


def test_table_without_rows_is_a_header(spark, scratch):
    table = spark.createDataFrame([], "response string, values array<long>")
    W.write_table(table, ["response", "Pay"], f"{scratch}/out")
    found = W.read_folder(spark, f"{scratch}/out", f"{scratch}/read").collect()
    assert sorted(r.value for r in found) == ["Pay", "response"]


@pytest.mark.parametrize("number", [1, 26, 27, 702, 703, 16384])
def test_column_letters(number):
    assert xlsx.column_number(xlsx.column_letters(number) + "12") == number


def test_uploads_come_back_labelled(spark, scratch):
    """Coders' marks beside predictions, for current versions only, and one filled workbook
    per upload."""
    schema = bayes.NaiveBayesModel.TABLES
    tables = {
        "classes": [("Food", 0, -1.0, 0.0), ("Food", 1, -1.5, 0.0), ("Pay", 0, -1.0, 0.0), ("Pay", 2, -1.5, 0.0)],
        "terms": [("Pay", 2, "salary", 3.0)], "idf": [("salary", 1.0)],
    }
    model = bayes.NaiveBayesModel(**{k: spark.createDataFrame(v, schema[k]) for k, v in tables.items()})
    cell = lambda at, text: f'<c r="{at}" t="inlineStr"><is><t>{text}</t></is></c>'
    rows = [
        cell("A1", "Why?") + cell("B1", "Pay") + cell("C1", "Own"), cell("A2", "Open-ended response"),
        cell("A3", "Low SALARY!") + '<c r="B3"><v>1.0</v></c>', cell("A4", "the soup") + cell("B4", "x"), cell("B5", "1"),
    ]
    answers = workbook({"Notes": "", "Answers": "".join(f'<row r="{n}">{r}</row>' for n, r in enumerate(rows, 1))})
    plain = workbook({"Answers": f'<row r="1">{cell("A1", "Why?")}</row><row r="3">{cell("A3", "salary")}</row>'})
    day = dt.datetime(2026, 1, 1)
    uploads = [
        (1, "s", "a_Final.xlsx", day, answers), (2, "s", "b_Final.xlsx", day, answers), (3, "s", "b_Final.xlsx", day.replace(day=2), answers[:-30]),
        (4, "s", "c_Final.xlsx", day, plain), (5, "s", "d_draft.xlsx", day, plain), (6, "s", "~$a_Final.xlsx", day, b"x"),
    ]
    files = spark.createDataFrame(uploads, SCHEMAS["workbook_files"])
    found = export_jobs.label_uploads(files, model, WordLists(stop_words=("the",)), scratch)
    assert found.columns == ["workbook_id", "row_no", "label", "response", "coded", "predicted"]
    assert sorted(map(tuple, found.collect()), key=repr) == [
        (1, 2, "Food", "Low SALARY!", None, 0), (1, 2, "Pay", "Low SALARY!", 1, 2),
        (1, 3, "Food", "the soup", None, 0), (1, 3, "Pay", "the soup", None, 0),
        (4, 2, "Food", "salary", None, 0), (4, 2, "Pay", "salary", None, 2),
    ]
    with open(f"{scratch}/filled/upload-00001.xlsx", "rb") as file:
        filled = [(r, c, v) for r, c, _, v in xlsx.cells(file.read(), 1)]
    assert filled == [
        (1, 1, "response"), (1, 2, "Food"), (1, 3, "Pay"), (2, 1, "Low SALARY!"), (2, 2, "0"), (2, 3, "2"),
        (3, 1, "the soup"), (3, 2, "0"), (3, 3, "0"),
    ]
    reasons = spark.read.parquet(f"{scratch}/read/unreadable").collect()
    assert [r.file_id for r in reasons] == [3]
