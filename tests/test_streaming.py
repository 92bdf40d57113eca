"""Streams fed in several files, with late rows, stopped and restarted."""

import os

from retailflow.operators import transactions as t
from retailflow.streaming import images as si
from retailflow.streaming import transactions as st
from tests.helpers import frame, listing_rows


def _rows(n_days=40):
    rows = []
    for d in range(1, n_days + 1):
        day = f"2021-{3 + (d - 1) // 28:02d}-{(d - 1) % 28 + 1:02d}"
        for c in range(3):
            rows.append((day, f"c{c}", f"{d % 5:09d}", 0.01 * d, 1))
            rows.append((day, f"c{c}", f"0{(d + c) % 7:09d}", None if d % 11 == 0 else 0.02, 2))
    return rows


def _land(spark, source, batch, rows):
    staging = f"{source}_staging/{batch}"
    frame(spark, "fashion_transactions", rows).coalesce(1).write.parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(source, f"{batch}-{f}"))


def test_streams_match_batch_after_restart(spark, scratch_dir):
    rows = _rows()
    # Made-up late rows: one arrives 25 days after its day, one has no valid day.
    late = [("2021-03-02", "c0", "0000000001", 0.5, 1), ("2021-02-30", "c9", "1", 0.1, 1), ("2021-03-02", "c0", "0000000009", 0.5, 1)]
    source = f"{scratch_dir}/in"
    os.makedirs(source)
    out = f"{scratch_dir}/out"
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2 :] + late

    _land(spark, source, "a", first[: len(first) // 2])
    _land(spark, source, "b", first[len(first) // 2 :])

    def queries():
        def stream():
            return st.transaction_stream(spark, source, max_files_per_trigger=1)

        return [
            st.start_clean_transactions(stream(), f"{out}/clean", f"{out}/cp_clean"),
            st.start_customer_day_baskets(stream(), f"{out}/baskets", f"{out}/cp_baskets"),
            st.start_daily_article_sales(stream(), f"{out}/sales", f"{out}/cp_sales"),
        ]

    for q in queries():
        q.awaitTermination()
    _land(spark, source, "c", second)
    for q in queries():
        q.awaitTermination()

    raw = frame(spark, "fashion_transactions", rows + late)
    clean = spark.read.parquet(f"{out}/clean")
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(map(tuple, t.normalize_transactions(raw).collect()), key=repr)

    baskets = st.publish_current(spark, f"{out}/baskets", ["customer_id", "t_dat_date"], f"{out}/baskets_now")
    want = t.build_baskets(t.normalize_transactions(raw))
    assert sorted(map(tuple, baskets.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)

    sales = {(r.day, r.article_id): (r.units, round(r.revenue, 9)) for r in st.current_rows(spark, f"{out}/sales", ["day", "article_id"]).collect()}
    dated = t.dated_sales(raw).groupBy("day", "article_id").agg({"price": "sum", "*": "count"}).collect()
    want_sales = {(r.day, r.article_id): (r["count(1)"], round(r["sum(price)"] or 0.0, 9)) for r in dated}
    assert sales == want_sales


def test_image_pack_stream_never_packs_twice(spark, scratch_dir):
    source = f"{scratch_dir}/listings"
    os.makedirs(source)
    out, cp = f"{scratch_dir}/packed", f"{scratch_dir}/cp"
    batch1 = {"file:/i/001/0010000001.jpg": b"a", "file:/i/001/0010000002.jpg": b"b"}
    batch2 = {"file:/i/002/0020000001.jpg": b"c", "file:/i/002/x.JPG": b"d"}
    frame(spark, "article_images", listing_rows(batch1)).coalesce(1).write.parquet(f"{source}/one")
    si.start_image_pack(si.image_listing_stream(spark, f"{source}/one"), out, cp).awaitTermination()
    si.start_image_pack(si.image_listing_stream(spark, f"{source}/one"), out, cp).awaitTermination()
    got = sorted((r.article_id, bytes(r.content)) for r in spark.read.parquet(out).collect())
    assert got == [("0010000001", b"a"), ("0010000002", b"b")]
    # A listing published again, with two new files, adds only those.
    frame(spark, "article_images", listing_rows(batch1 | batch2)).coalesce(1).write.mode("append").parquet(f"{source}/one")
    si.start_image_pack(si.image_listing_stream(spark, f"{source}/one"), out, cp).awaitTermination()
    assert sorted(r.article_id for r in spark.read.parquet(out).collect()) == ["0010000001", "0010000002", "0020000001", "x.JPG"]
