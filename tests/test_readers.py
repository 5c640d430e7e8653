"""Round trips through the readers and writers on files the tests build."""

import datetime as dt
import zipfile

import pandas as pd
from pyspark.sql import types as T

from meritgrid.sources.readers import (load_spell_extracts, parse_first_sheet, read_delimited, read_stata_files,
                                       read_workbooks, schema_from_positions)
from meritgrid.sources.writers import dated_path, write_csv

SCHEMA = schema_from_positions(["school", "name", "rate"], "icd")


def test_delimited_text_with_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text("school,name,rate,extra\n1,One,12.5,x\n2,NA,NA,y\n3,,oops,z\n,Four,7,w\n")
    (tmp_path / "b.tsv").write_text("school\tname\trate\n5\tFive\t1.5\n")
    rows = sorted(read_delimited(spark, str(tmp_path / "a.csv"), SCHEMA).collect(),
                  key=lambda r: (r.school is None, r.school or 0))
    assert [tuple(r) for r in rows] == [(1, "One", 12.5), (2, None, None), (3, None, None),
                                        (None, "Four", 7.0)]
    tsv = read_delimited(spark, str(tmp_path / "b.tsv"), SCHEMA, sep="\t").collect()
    assert [tuple(r) for r in tsv] == [(5, "Five", 1.5)]


def test_spell_extracts_get_student_flags(spark, tmp_path):
    (tmp_path / "spells").mkdir()
    header = "school_year,district_no,school_no,student_key,grade,begin_date,extract_ts,extra\n"
    (tmp_path / "spells/1.csv").write_text(header + '2017,1,2,7,"0""5,\n x",2016-08-01,2017-06-30 10:11:12.123456,z\n')
    (tmp_path / "spells/2.csv").write_text(header + "2017,1,2,8,NA,bad,,\n2017,1,2,,05,,,\n")
    (tmp_path / "people.tsv").write_text("Student Key\tDirect Cert (Econ Dis)\tEnglish Learner\tP01\n7\tN\tY\t\n7\tY\t\t\n")
    rows = {r.student_key: r for r in load_spell_extracts(spark, str(tmp_path / "spells"), str(tmp_path / "people.tsv")).collect()}
    assert len(rows) == 3
    assert (rows[7].grade, rows[7].begin_date, rows[7].extract_ts) == ('0"5,\n x', dt.date(2016, 8, 1), dt.datetime(2017, 6, 30, 10, 11, 12, 123456))
    assert (rows[7].ed, rows[7].el, rows[7].swd) == (True, True, False)
    assert (rows[8].grade, rows[8].begin_date, rows[8].ed) == (None, None, None) and rows[None].el is None


def test_stata_files_in_parallel(spark, tmp_path):
    for i in range(3):
        frame = pd.DataFrame({"school": [i, i + 10], "name": [f"s{i}", "x"], "rate": [1.5 * i, None]})
        frame.to_stata(tmp_path / f"part{i}.dta", write_index=False)
    df = read_stata_files(spark, str(tmp_path / "*.dta"), SCHEMA)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[:3] == [(0, "s0", 0.0), (1, "s1", 1.5), (2, "s2", 3.0)]
    assert len(rows) == 6 and all(r[2] is None for r in rows[3:])


def write_workbook(path, header, rows):
    """A minimal .xlsx: shared strings for text, numbers inline, one sheet."""
    strings = []

    def ref(col, row):
        return f"{chr(65 + col)}{row}"

    def cell(col, row, value):
        if value is None:
            return ""
        if isinstance(value, str):
            strings.append(value)
            return f'<c r="{ref(col, row)}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref(col, row)}"><v>{value}</v></c>'

    body = []
    for r, values in enumerate([header] + rows, start=1):
        body.append(f'<row r="{r}">' + "".join(cell(c, r, v) for c, v in enumerate(values)) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>'
    shared = f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    book = f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)


def test_workbooks_first_sheet(spark, tmp_path):
    write_workbook(tmp_path / "a.xlsx", ["school", "name", "rate"], [[1, "One", 2.5], [2, None, "n/a"]])
    write_workbook(tmp_path / "b.xlsx", ["rate", "school"], [[9.0, 3]])
    assert parse_first_sheet((tmp_path / "a.xlsx").read_bytes())[1] == [1.0, "One", 2.5]
    df = read_workbooks(spark, str(tmp_path / "*.xlsx"), SCHEMA)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "One", 2.5), (2, None, None), (3, None, 9.0)]


def test_csv_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2, None, 1.5), (1, "a", None)], "school long, name string, rate double")
    out = write_csv(df, str(tmp_path / "report.csv"), dt.date(2017, 9, 6), sort_by=["school"], dated=True)
    assert out.endswith("report_Sep06.csv")
    back = read_delimited(spark, out, T.StructType(df.schema.fields)).orderBy("school").collect()
    assert [tuple(r) for r in back] == [(1, "a", None), (2, None, 1.5)]
    assert dated_path("x/file", dt.date(2017, 1, 2)) == "x/file_Jan02"
