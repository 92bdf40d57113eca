"""Image scan, pack and validity check on generated images."""

import struct
import zlib

import numpy as np
import pytest

from retailflow.functions import imaging
from retailflow.operators import images as im
from retailflow.plans import images as jobs
from tests.helpers import frame, listing_rows, png_bytes


def gradient(h, w):
    y, x = np.mgrid[0:h, 0:w]
    return np.stack([(x * 255 // max(w - 1, 1)), (y * 255 // max(h - 1, 1)), ((x + y) % 256)], axis=2).astype(np.uint8)


@pytest.fixture()
def files():
    rgba = np.dstack([gradient(40, 30), np.full((40, 30), 7, dtype=np.uint8)])
    return {
        "file:/img/010/0100000001.jpg": png_bytes(gradient(450, 300)),
        "file:/img/010/0100000002.jpg": png_bytes(np.full((64, 64), 90, dtype=np.uint8)),
        "file:/img/011/0110000001.jpg": png_bytes(rgba),
        # Made-up corrupt files: text and an empty file named as images.
        "file:/img/011/0110000002.jpg": b"this is not an image",
        "file:/img/011/0110000003.jpg": b"",
        "file:/img/011/notes.txt": b"notes",
        "file:/img/011/UPPER.JPG": png_bytes(gradient(8, 8)),
        "file:/img/reshoot/0100000001.jpg": png_bytes(gradient(10, 10)),
    }


def test_scan_rules(spark, files):
    scanned = {r.article_id: r.path for r in im.scan_images(frame(spark, "article_images", listing_rows(files))).collect()}
    assert set(scanned) == {"0100000001", "0100000002", "0110000001", "0110000002", "0110000003"}
    assert scanned["0100000001"] == "file:/img/010/0100000001.jpg"


def test_pack_keeps_every_file(spark, files):
    packed = im.pack_images(frame(spark, "article_images", listing_rows(files))).collect()
    assert sorted(r.article_id for r in packed) == sorted(
        ["0100000001", "0100000002", "0110000001", "0110000002", "0110000003", "notes.txt", "UPPER.JPG", "0100000001"]
    )
    assert {bytes(r.content) for r in packed} == set(files.values())


def test_image_error():
    """The JPEG below is only markers, made up for this test; so are the broken files."""
    jpeg = b"\xff\xd8\xff\xe0\x00\x04ab\xff\xc0\x00\x04cd\xff\xda\x00\x04efpixels\xff\xd9"
    png = png_bytes(gradient(20, 30))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    # A 1 x 1 interlaced image has its pixel in the first pass and the other passes empty.
    interlaced = png[:8] + chunk(b"IHDR", struct.pack(">IIBBBBB", 1, 1, 8, 2, 0, 0, 1)) + chunk(b"IDAT", zlib.compress(b"\0abc")) + chunk(b"IEND", b"")
    assert [imaging.image_error(x) for x in (jpeg, png, interlaced)] == [None] * 3
    bad_header = png[:8] + chunk(b"IHDR", b"short") + png[33:]
    for broken in (None, b"", b"text", jpeg[:-9], jpeg[:12], png[:-20], png[:60] + b"x" + png[61:], bad_header, png[:8]):
        assert imaging.image_error(broken)


def test_decode_failures(spark, files):
    listing = frame(spark, "article_images", listing_rows(files))
    got = {r.article_id: r.length for r in im.decode_failures(im.scanned_with_content(listing)).collect()}
    assert got == {"0110000002": 20, "0110000003": 0}


def test_no_image_fails(spark, scratch_dir):
    listing = frame(spark, "article_images", listing_rows({"file:/img/a.txt": b"x"}))
    with pytest.raises(FileNotFoundError):
        jobs._require_images(listing)


def test_missing_and_catalogue_views(spark, files, scratch_dir):
    from tests.helpers import write_tables

    tx = [
        ("2021-01-01", "c1", "100000001", 0.1, 1),
        ("2021-01-01", "c1", "0110000002", 0.1, 1),
        ("2021-01-02", "c2", "0110000002", 0.1, 1),
        ("2021-01-02", "c2", "0199999999", 0.1, 1),
    ]
    articles = [
        ("0100000001", 1000000, "Vest", "Vest", "Upper body", "Black", "Jersey", None),
        ("0110000002", 1100000, None, "Sock", "Hosiery", None, None, "Pairs."),
        ("0120000001", 1200000, "Unsold", "Coat", "Outerwear", "Grey", None, None),
    ]
    folder = write_tables(
        spark,
        f"{scratch_dir}/tables",
        {"fashion_transactions": tx, "fashion_articles": articles, "article_images": listing_rows(files)},
    )
    missing = {r.article_id: (r.units, r.reason) for r in jobs.articles_missing_images(spark, folder).collect()}
    assert missing == {"0110000002": (2, "undecodable"), "0199999999": (1, "no_file")}


def test_image_coverage_by_group(spark, files, scratch_dir):
    from tests.helpers import write_tables

    tx = [
        ("2021-01-01", "c1", "100000001", 0.1, 1),
        ("2021-01-01", "c1", "0110000002", 0.1, 1),
        ("2021-01-02", "c2", "0110000002", 0.1, 1),
        ("2021-01-02", "c2", "0199999999", 0.1, 1),
        ("2021-01-03", "c3", "0100000002", 0.1, 1),
    ]
    articles = [
        ("0100000001", 1000000, "Vest", "Vest", "Upper body", "Black", None, None),
        ("0100000002", 1000000, "Top", "Top", "Upper body", "Black", None, None),
        ("0110000002", 1100000, None, "Sock", "Hosiery", None, None, None),
    ]
    folder = write_tables(
        spark,
        f"{scratch_dir}/tables",
        {"fashion_transactions": tx, "fashion_articles": articles, "article_images": listing_rows(files)},
    )
    got = {r.product_group_name: tuple(r)[1:] for r in jobs.article_image_coverage_by_group(spark, folder).collect()}
    assert got == {
        "Upper body": (2, 2, 2, 2, 1.0),
        "Hosiery": (1, 0, 2, 0, 0.0),
        "Unknown": (1, 0, 1, 0, 0.0),
    }


def test_read_image_tree_lists_only_lower_case_jpg(spark, scratch_dir):
    import os

    root = os.path.join(scratch_dir, "catalog")
    for name, data in {
        "010/0100000001.jpg": b"a",
        "010/0100000002.JPG": b"b",
        "011/notes.txt": b"c",
        "reshoot/0100000001.jpg": b"dd",
    }.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    scanned = im.scan_images(im.read_image_tree(spark, root)).collect()
    assert [(r.article_id, r.length) for r in scanned] == [("0100000001", 1)]
    assert scanned[0].path.endswith("/010/0100000001.jpg")
