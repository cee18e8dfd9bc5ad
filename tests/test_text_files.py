"""Lines and records of text files, written by the tests with made-up content."""

from pyspark.sql import functions as F

from wqflow.plans import files
from wqflow.sources.sinks import read_published
from wqflow.sources.text_files import csv_records, numbered_lines, read_lines


def write(folder, **contents):
    folder.mkdir()
    for name, text in contents.items():
        (folder / f"{name}.txt").write_bytes(text.encode())
    return str(folder)


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    folder = write(tmp_path / "lines", a="".join(f"line {i}\r\n" for i in range(1, 2001)), b="head\nlast")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = numbered_lines(read_lines(spark, folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.file_name, r.number, r.line, r.header) for r in rows) == sorted(
        [("a.txt", i, f"line {i}", "line 1") for i in range(1, 2001)] + [("b.txt", 1, "head", "head"), ("b.txt", 2, "last", "head")])


def test_quoted_fields_hold_anything(spark, tmp_path):
    text = 'a,"b, c"\r\n"one\r\ntwo, ""three""\nfour",\\\r\n,""\r\n"x","y",z\r\n" p ",q"q"q\r\n"' + 'long ""text"" ' * 20_000 + '",1\r\n'
    rows = csv_records(read_lines(spark, write(tmp_path / "csv", f=text))).orderBy("number").collect()
    assert [r.fields for r in rows] == [["a", "b, c"], ['one\r\ntwo, "three"\nfour', "\\"], [None, None], ["x", "y", "z"], [" p ", 'q"q"q'],
                                        ['long "text" ' * 20_000, "1"]]
    assert all(r.names == ["a", "b, c"] for r in rows)


def test_portal_exports_in_different_column_orders(spark, tmp_path):
    folder = write(tmp_path / "portal", a="ActivityStartDate,More,ResultMeasureValue\n2001-02-30,x, 1.5E1 \n2001-2-3,x,<5\n2001-02-03,x\n",
                   b="ResultMeasureValue,ActivityStartDate\r\n-2,2001-02-03\r\n")
    rows = files.load_portal_exports(spark, folder).select("file_name", F.col("sample_date").cast("string"), "result", "unit").collect()
    assert sorted(map(tuple, rows), key=repr) == [("a.txt", None, 15.0, None), ("a.txt", None, None, None), ("b.txt", "2001-02-03", -2.0, None)]
    assert [(r.file_name, r.record) for r in read_published(spark, "portal_export_quarantine").collect()] == [("a.txt", "2001-02-03,x")]


def test_error_pages_among_usgs_exports_are_rejected(spark, tmp_path):
    folder = write(tmp_path / "usgs", good='# c\nsite_no\tsample_dt\tresult_va\n5s\t10d\t1n\n03\t2001-02-03\t"1\n04\t2001-02\t2\n#05\t\n 06 \t2001-02-03\t3\n',
                   page="<html>\n<p>site_no\t2001-02-03\n</html>\n", empty="# only a comment\n", none="site_no\tsample_dt\n5s\t10d\n")
    rows = files.load_usgs_exports(spark, folder).collect()
    assert sorted((r.file_name, r.site_no, r.result_va) for r in rows) == [("good.txt", " 06 ", 3.0), ("good.txt", "03", None)]
    assert [r.file_name for r in read_published(spark, "usgs_export_rejects").collect()] == ["page.txt"]


def test_archive_lines_keep_inner_text(spark, tmp_path):
    top = "\t".join(files.ARCHIVE_COLUMNS) + "\n" + "\t".join(["---"] * 12) + "\n"
    line = '21STAMB \t 03000048\t665\t1990-01-02\t 905\t\t \t 1.5 \t"K"\t0712 é\\\tA  B\t\n'
    folder = write(tmp_path / "archive", one=top + line * 2 + line.replace(" 1.5 ", "  "), two=top, three=top + line.replace("1990-01-02", " "))
    rows = files.load_archive_files(spark, folder).collect()
    assert len(rows) == 2 and tuple(rows[0])[:3] == ("21STAMB", "03000048", 665)
    assert tuple(rows[0])[4:] == ("905", None, None, 1.5, '"K"', "0712 é\\", "A  B", None)


def test_annual_units_and_network_members(spark, tmp_path):
    annual = write(tmp_path / "annual", a='site,year,"solids, all [kt]",flow [cms],days\n03,2001,2,,7\n')
    got = {r.parameter: tuple(r)[4:] for r in files.load_annual_files(spark, annual).collect()}
    assert got == {"solids, all": ("kt", 2.0, 2e6 / 0.45359237, "pound"), "flow": ("cms", None, None, "cubic feet per second"), "days": (None, 7.0, 7.0, None)}
    assert read_published(spark, "annual_files").where("unit = 'kt'").count() == 1
    network = write(tmp_path / "network", n='[\n {"gage_id": "03", "location": "at B", "river": "A", "scale_factor": 1},\n {"nested": false, "gage_id": "04", "upstream_gage": null}\n]')
    rows = files.load_network_files(spark, network).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("n.txt", 1, "03", "A", "at B", "A at B", 1.0, None, None), ("n.txt", 2, "04", None, None, None, None, None, False)]
