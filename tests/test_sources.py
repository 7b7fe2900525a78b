"""Request payload parsing and the labelled CSV reader, on rows built here."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from verdant.sources.labelled_csv import read_labelled_csv
from verdant.sources.requests import request_rows

FEATURES = ("a", "b")


def payloads(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")


def test_cells_bind_by_name_and_numbers_are_lenient(spark):
    bodies = [
        json.dumps({"columns": ["b", "a"], "index": [0, 1], "data": [[1, "2"], [" 3.5 ", 4]]}),
        json.dumps({"columns": ["a", "comment"], "index": [7], "data": [[5, "hi"]]}),
        json.dumps({"columns": ["a", "b"], "index": [0], "data": [["n/a", None]]}),
    ]
    rows, bad = request_rows(payloads(spark, bodies), FEATURES)
    got = {(r.request_id, r.pos): (r.a, r.b, r.extra_columns) for r in rows.collect()}
    assert got == {
        (0, 0): (2.0, 1.0, 0),
        (0, 1): (4.0, 3.5, 0),
        (1, 0): (5.0, None, 1),
        (2, 0): (None, None, 0),
    }
    assert bad.count() == 0


def test_unparseable_bodies_are_quarantined(spark):
    bodies = ['{"columns": ["a", "b"], "data": [[1, 2]', '{"index": [0]}', "not json"]
    rows, bad = request_rows(payloads(spark, bodies), FEATURES)
    assert rows.count() == 0
    assert {r.request_id: r.reason for r in bad.collect()} == {0: "invalid_json", 1: "missing_columns", 2: "invalid_json"}


def test_text_after_a_body_and_white_space_around_numbers(spark):
    good = '{"columns": ["a"], "index": [0], "data": [["\\t3.5\\u00a0"]]}'
    rows, bad = request_rows(payloads(spark, [good + " \n", good + " x", good + "]", f"{good}, {good}"]), ("a",))
    assert [(r.request_id, r.a) for r in rows.collect()] == [(0, 3.5)]
    assert {r.request_id: r.reason for r in bad.collect()} == dict.fromkeys((1, 2, 3), "invalid_json")


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_labelled_csv_with_and_without_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with_header = write(folder, "h.csv", "a,b,species\n1,2.5,x\n\n3,,\" y \"\nNaN,4,z\t\n")
    without = write(folder, "n.csv", "5,6,w\n7,8,v\n")
    got = read_labelled_csv(spark, [with_header, without], ["a", "b"], "species").collect()
    rows = sorted((os.path.basename(r.file), r.line, r.a, r.b, r.species) for r in got)
    assert rows[0] == ("h.csv", 1, 1.0, 2.5, "x")
    assert rows[1] == ("h.csv", 2, 3.0, None, " y ")
    assert rows[2][:2] == ("h.csv", 3) and rows[2][2] != rows[2][2] and rows[2][3:] == (4.0, "z\t")
    assert rows[3:] == [("n.csv", 1, 5.0, 6.0, "w"), ("n.csv", 2, 7.0, 8.0, "v")]


def test_labelled_csv_numbers_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = [f"{i},{i / 2},c{i % 3}" for i in range(20000)]
    path = write(folder, "big.csv", "a,b,species\n" + "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_labelled_csv(spark, [path], ["a", "b"], "species").select("line", "a").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000
    assert all(r.line == int(r.a) + 1 for r in got)


@pytest.mark.parametrize("header", [True, False])
def test_labelled_csv_takes_a_folder_of_parts_as_one_file(spark, header):
    folder = tempfile.mkdtemp(prefix="csv-") + "/log"
    rows = spark.range(0, 5000, 1, 7).select(F.col("id").alias("a"), (F.col("id") / 2).alias("b"), F.lit("c").alias("species"))
    rows.write.option("header", header).csv(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_labelled_csv(spark, [folder], ["a", "b"], "species").select("file", "line", "a").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line, r.a) for r in got) == [(i + 1, float(i)) for i in range(5000)]
    assert {r.file.rsplit("/", 1)[1] for r in got} == {"log"}


@pytest.mark.parametrize("body", ["", "{}", '{"columns": null, "data": [[1]]}'])
def test_empty_and_partial_bodies(spark, body):
    rows, bad = request_rows(payloads(spark, [body]), FEATURES)
    assert rows.count() == 0 and bad.count() == 1
