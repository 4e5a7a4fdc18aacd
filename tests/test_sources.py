"""Round trips through the CSV and XLSX sources.  All text values are made up
for the tests."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pitchside.plans.reports import roster_export
from pitchside.sources.split import read_split, write_split_by_key
from pitchside.sources.workbooks import read_evaluation_workbooks

HEADER = (
    "Registration Id,Export File,Exported At,Club,Season Year,Registered At,Updated At,"
    "Player Id,Player First Name,Player Last Name,Account First Name,Account Last Name,"
    "Account Email,Account Phone,Birth Date,Gender,Volunteer Head Coach,Practice Conflict,"
    "Address,City,Medical Release"
)


def test_split_by_key(spark, scratch):
    df = spark.createDataFrame(
        [(1, "a"), (2, "A"), (3, ""), (4, None), (5, "x/y"), (6, "b")],
        "src_order long, k string",
    ).withColumn("exported_at", F.lit(dt.datetime(2021, 1, 1))).withColumn("export_file", F.lit("f"))
    counts = {r.key_value: r.n_rows for r in write_split_by_key(df, "k", f"{scratch}/split").collect()}
    assert counts == {"a": 2, "x/y": 1, "b": 1}
    back = read_split(spark, f"{scratch}/split")
    per = {r.key_value: r["count"] for r in back.groupBy("key_value").count().collect()}
    assert per == {"a": 2, "x/y": 1, "b": 1}
    assert "k" in back.columns
    # Without its first row the group has another spelling, and one group is gone.
    write_split_by_key(df.where(~F.col("src_order").isin(1, 6)), "k", f"{scratch}/split")
    again = read_split(spark, f"{scratch}/split")
    assert {(r.key_value, r.src_order) for r in again.collect()} == {("A", "2"), ("x/y", "5")}


def _xlsx(sheets, shared):
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        tags = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                       for i, (n, _) in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>{tags}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="x"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        si = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{si}</sst>')
        for i, (_, body) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_reader(spark, scratch):
    shared = ["Player First Name", "Player Last Name", "Rating", "Evaluator", "Comments", "Ann"]
    header = '<row r="1">' + "".join(
        f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDE")) + "</row>"
    master = header + (
        '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2" t="inlineStr"><is><t> Lee </t></is></c>'
        '<c r="C2"><v>4.5</v></c></row>'
        '<row r="5"><c r="A5" t="inlineStr"><is><t>Bo</t></is></c><c r="E5" t="inlineStr"><is><t>'
        '</t></is></c></row>'
    )
    late = header + '<row r="2"><c r="A2" t="inlineStr"><is><t>Cy</t></is></c><c r="C2"><v>2</v></c></row>'
    os.makedirs(f"{scratch}/books/C1")
    with open(f"{scratch}/books/C1/eval.xlsx", "wb") as fh:
        fh.write(_xlsx([("Late adds", late), ("Master", master)], shared))
    first = read_evaluation_workbooks(spark, f"{scratch}/books").collect()
    assert [(r.workbook, r.sheet, r.sheet_row, r.player_first_name, r.rating) for r in first] == [
        ("C1/eval.xlsx", "Late adds", 2, "Cy", 2.0)
    ]
    named = sorted(read_evaluation_workbooks(spark, f"{scratch}/books", "Master").collect(),
                   key=lambda r: r.sheet_row)
    assert [(r.sheet_row, r.player_first_name, r.player_last_name, r.rating, r.comments)
            for r in named] == [(2, "Ann", "Lee", 4.5, None), (5, "Bo", None, None, None)]
    assert read_evaluation_workbooks(spark, f"{scratch}/books", "Other").count() == 0


def test_evaluations_from_workbooks(spark, scratch):
    from pitchside.sources.workbooks import evaluations_from_workbooks

    shared = ["Player First Name", "Player Last Name", "Rating", "Evaluator", "Comments"]
    header = '<row r="1">' + "".join(
        f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDE")) + "</row>"
    late = header + '<row r="2"><c r="A2" t="inlineStr"><is><t>Cy</t></is></c><c r="C2"><v>2</v></c></row>'
    master = header + '<row r="3"><c r="A3" t="inlineStr"><is><t>Di</t></is></c><c r="C3"><v>4</v></c></row>'
    os.makedirs(f"{scratch}/books/RC01-002")
    with open(f"{scratch}/books/RC01-002/evaluations_2022_1_ab.xlsx", "wb") as fh:
        fh.write(_xlsx([("Late adds", late), ("Master", master)], shared))
    rows = sorted(evaluations_from_workbooks(spark, f"{scratch}/books").collect(),
                  key=lambda r: r.sheet_index)
    assert [(r.club, r.season_year, r.sheet, r.sheet_index, r.sheet_row, r.player_first_name,
             r.rating) for r in rows] == [
        ("RC01-002", 2022, "Late adds", 1, 2, "Cy", 2.0),
        ("RC01-002", 2022, "Master", 2, 3, "Di", 4.0),
    ]


def test_split_by_key_on_sign_ups(spark, data_dir, scratch):
    from pitchside.sources.tables import load_folder

    regs = load_folder(spark, f"{data_dir}/odd").registrations
    counts = {r.key_value: r.n_rows for r in write_split_by_key(regs, "city", f"{scratch}/cities").collect()}
    back = read_split(spark, f"{scratch}/cities")
    written = {r.key_value: r["count"] for r in back.groupBy("key_value").count().collect()}
    assert written == counts
    assert sum(counts.values()) == regs.where(F.col("city").isNotNull() & (F.col("city") != "")).count()
    assert len({k.lower() for k in counts}) == len(counts)
