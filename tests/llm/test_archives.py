"""Web archives: round trip, revisits and salvage of damaged files."""

import glob
import gzip
import hashlib
import os

from sitecast.llm import warc
from sitecast.sources.tables import work_dir

BIG = "é<p>" * 400


def test_round_trip(spark):
    rows = [(1, "http://a/", BIG), (5, None, BIG), (3, "x\r\ny", BIG), (4, "u", "small"), (6, "u", "small"), (7, "u", None), (8, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS payload")
    got = {r.page_id: r for r in warc.archive_round_trip(pages, work_dir(spark, "case")).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 3: 5, 4: None, 5: None, 6: None, 7: None, 8: None}
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {1, 3}
    path = work_dir(spark, "case")
    warc.write_archives(pages.limit(0), path)
    assert warc.archive_index(spark, path, 0).count() == 0


def _record(i, text):
    data = text.encode()
    return warc._record(i, "http://a/", data, hashlib.sha1(data).hexdigest(), None, "2020-01-01T00:00:00Z")


def test_salvage_of_damaged_archives():
    """The archives are damaged on purpose."""
    for pack in (gzip.compress, bytes):
        parts = [pack(_record(i, f"page {i} " * 50)) for i in range(5)]
        broken = parts[1][: len(parts[1]) // 2] + b"\xff\xff" + parts[1][len(parts[1]) // 2 + 2 :]
        data = b"junk" + parts[0] + broken + parts[2] + parts[3][:40] + parts[4]
        found = list(warc.salvage(data))
        assert [r["record_id"] for r in found if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 2, 4)]
        gaps = [(r["offset"], r["length"]) for r in found if "problem" in r]
        second = 4 + len(parts[0])
        assert gaps == [(0, 4), (second, len(parts[1])), (second + len(parts[1]) + len(parts[2]), 40)]
        assert sum(r["length"] for r in found) == len(data)


def test_damage_is_reported(spark, caplog):
    """One archive is damaged on purpose."""
    pages = spark.createDataFrame([(i, "http://a/", f"page {i} " * 90) for i in range(20)], "page_id long, url string, html string")
    path = work_dir(spark, "case")
    warc.write_archives(pages.coalesce(1), path)
    (name,) = glob.glob(f"{path}/part-*")
    with open(name, "r+b") as file:
        file.seek(700)
        file.write(b"????")
    for checksum in glob.glob(f"{path}/.part-*.crc"):
        os.remove(checksum)
    found = warc.archive_index(spark, path, 20).collect()
    assert len(found) == 19 and "cannot be read" in caplog.text and "19 records read back, 20 written" in caplog.text
