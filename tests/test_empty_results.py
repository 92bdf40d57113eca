"""Jobs over tables in which a part of the result has no rows."""

from retailflow.plans import fashion, segments
from tests.helpers import frame, write_tables

CUSTOMER = ("c1", None, None, "ACTIVE", "NONE", 30, "p")


def folder(spark, scratch_dir, sales):
    customers = frame(spark, "fashion_customers", []).columns
    return write_tables(spark, f"{scratch_dir}/tables", {"fashion_transactions": sales, "fashion_customers": [CUSTOMER[: len(customers)]]})


def test_no_row_fails_validation(spark, scratch_dir):
    tables = folder(spark, scratch_dir, [("2021-03-01", "c1", "0100000001", 0.1, 1)])
    assert fashion.validate_fashion_transactions(spark, tables).count() == 0


def test_line_break_after_an_id_is_reported(spark, scratch_dir):
    tables = folder(spark, scratch_dir, [("2021-03-01", "c1", "0100000001\n", 0.1, 1)])
    assert [r.reasons for r in fashion.validate_fashion_transactions(spark, tables).collect()] == [["bad_article"]]


def test_segments_without_a_valid_day(spark, scratch_dir):
    tables = folder(spark, scratch_dir, [("someday", "c1", "0100000001", 0.1, 1)])
    assert segments.customer_segments_kmeans(spark, tables).count() == 0
    assert segments.segment_profiles(spark, tables).count() == 0
    assert fashion.customer_cohort_retention(spark, tables).count() == 0


def test_sold_id_with_a_line_break_comes_back_whole(spark, scratch_dir):
    tables = folder(spark, scratch_dir, [("2021-03-01", "c1", "100000001\n", 0.1, 1)])
    assert [r.article_id for r in fashion.sold_article_ids(spark, tables).collect()] == ["100000001\n"]
