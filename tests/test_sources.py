"""Readers, writers and cleaning helpers."""

import os

import pytest

from retailflow.operators import cleaning
from retailflow.sources import read_csv, read_files, read_raw_csv, write_csv, write_parquet
from retailflow.sources.tables import SCHEMAS


def test_raw_csv_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "products.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up product rows with a doubled quote, a comma and a bad number.
        fh.write('product_id,product_name,aisle_id,department_id\n')
        fh.write('102,"Bread, 12"" loaf",3,3\n')
        fh.write('0103,Apple,x,1\n')
    typed = read_raw_csv(spark, path, SCHEMAS["grocery_products"]).collect()
    assert [tuple(r) for r in typed] == [(102, 'Bread, 12" loaf', 3, 3), (103, "Apple", None, 1)]
    text = read_raw_csv(spark, path).collect()
    assert text[1].product_id == "0103"
    inferred = read_raw_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["product_id"] == "int"
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, os.path.join(scratch_dir, "missing.csv"))


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [("0001", '  "x", y  ', None), ("0002", "", "é")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    out = os.path.join(scratch_dir, "out")
    write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = sorted(tuple(r) for r in read_csv(spark, out, df.schema).collect())
    assert back == sorted(rows)


def test_parquet_overwrite_and_files(spark, scratch_dir):
    out = os.path.join(scratch_dir, "p")
    write_parquet(spark.range(3), out)
    write_parquet(spark.range(5), out)
    assert spark.read.parquet(out).count() == 5
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(os.path.join(folder, "sub"))
    for name, data in (("a.jpg", b"a"), ("sub/b.jpg", b"bb"), ("c.txt", b"c")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    flat = read_files(spark, folder, glob="*.jpg").collect()
    assert [r.length for r in flat] == [1]
    deep = sorted(r.length for r in read_files(spark, folder, glob="*.jpg", recursive=True).collect())
    assert deep == [1, 2]


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(1, None, None), (2, float("nan"), "x")], "id int, gap double, name string")
    assert cleaning.fill_nulls(df, {"gap": 0.0}).where("id = 1").first().gap == 0.0
    assert cleaning.fill_unknown(df, ["name"]).where("id = 1").first().name == "Unknown"
    assert cleaning.drop_missing(df, "gap").count() == 0
    assert [r.id for r in cleaning.preview(df, 1, ["id"]).collect()] == [1]


def test_declared_schema_binds_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up rows: the header names differ, one row is short and one has an extra cell.
        fh.write("a,b,c,d,e,f,g\n")
        fh.write("1,10,prior,1,0,8,\n")
        fh.write("2,10,prior\n")
        fh.write("3,10,train,3,3,17,30.0,extra\n")
    rows = sorted(tuple(r) for r in read_raw_csv(spark, path, SCHEMAS["grocery_orders"]).collect())
    assert rows == [
        (1, 10, "prior", 1, 0, 8, None),
        (2, 10, "prior", None, None, None, None),
        (3, 10, "train", 3, 3, 17, 30.0),
    ]
