import datetime

from pyspark.sql import functions as F

from retailflow.functions import columns as c


def test_parse_day_is_strict(spark):
    values = ["2021-03-01", "2022-02-30", "2021-13-01", "", "2021-3-01", "2021-03-01 ", None, "20210301", "2021/03/01"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(c.parse_day("t")).collect()]
    assert got == [datetime.date(2021, 3, 1)] + [None] * 8


def test_pad_article_id_pads_and_cuts(spark):
    df = spark.createDataFrame([("663713001",), ("0663713001",), ("123456789012",), ("",)], "a string")
    got = [r[0] for r in df.select(c.pad_article_id("a")).collect()]
    assert got == ["0663713001", "0663713001", "1234567890", "0000000000"]


def test_label_normalisation_keeps_tabs_and_full_width(spark):
    # Made-up label spellings, including a tab and full-width letters.
    raw = [" active ", "\tACTIVE", "ＡＣＴＩＶＥ", "left club", "Left  Club", None]
    df = spark.createDataFrame([(v,) for v in raw], "s string")
    rows = df.select(c.normalize_label("s").alias("n"), c.club_status_code(c.normalize_label("s")).alias("k")).collect()
    assert [r.n for r in rows] == ["ACTIVE", "\tACTIVE", "ＡＣＴＩＶＥ", "LEFT CLUB", "LEFT  CLUB", None]
    assert [r.k for r in rows] == [0, -1, -1, 2, -1, -1]


def test_news_frequency_codes(spark):
    raw = ["NONE", "None", "no", " Monthly", "regularly", "weekly", None]
    df = spark.createDataFrame([(v,) for v in raw], "s string")
    got = [r[0] for r in df.select(c.news_frequency_code(c.normalize_label("s"))).collect()]
    assert got == [0, 0, 0, 1, 2, 0, 0]


def test_null_outside_and_bands(spark):
    df = spark.createDataFrame([(v,) for v in [14, 15, 24, 25, 64, 65, 100, 101, None]], "a int")
    rows = df.select(c.null_outside("a", 15, 100).alias("k"), c.age_band("a").alias("b")).collect()
    assert [r.k for r in rows] == [None, 15, 24, 25, 64, 65, 100, None, None]
    assert [r.b for r in rows] == [None, "15-24", "15-24", "25-34", "55-64", "65-100", "65-100", None, None]


def test_file_name_and_strip_jpg(spark):
    paths = ["file:/x/010/0100000001.jpg", "file:/x/011/UPPER.JPG", "file:/x/notes_0.txt", "a.jpg.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(c.strip_jpg(c.file_name("p"))).collect()]
    assert got == ["0100000001", "UPPER.JPG", "notes_0.txt", "a.jpg"]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(datetime.date(2021, 3, 7),), (datetime.date(2021, 3, 8),)], "d date")
    got = [r[0] for r in df.select(c.week_start(F.col("d"))).collect()]
    assert got == [datetime.date(2021, 3, 1), datetime.date(2021, 3, 8)]
