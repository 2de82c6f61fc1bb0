"""Archives give back every page, and store each payload once."""

import base64
import gzip
import hashlib

import pytest

from redeemkit.llm import warc

#: Made-up pages: copies, empty ones, texts that look like records, and a URL that tries to add a header.
PAGES = [(5, "http://a.test/1", "<p>one</p>"), (3, "http://a.test/2", "<p>one</p>"), (9, None, "<p>one</p>"), (4, "http://b.test/", None),
         (6, "http://b.test/x y", ""), (7, "http://c.test/", "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nbc\r\n\r\n"), (8, "u\r\nWARC-Type: x", "é漢\n"),
         (10, "http://d.test/", "WARC/1.1\r\n" * 5), (11, "http://d.test/", "long " * 200_000), (12, "e", "\n"), (12, "e", "\n"), (None, "f", "<p>one</p>"), (None, "g", "alone")]


def archive(spark, rows, path):
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, digest string, refers_to string")
    return warc.read(spark, warc.write(pages.repartition(3), str(path)))


def test_archives_give_back_every_page(spark, tmp_path):
    got = warc.restored(archive(spark, PAGES, tmp_path / "pages")).collect()
    found = sorted((r["page_id"] or "", bytes(r["payload"]), r["payload_bytes"]) for r in got)
    want = [(p, (html or "").encode()) for p, _, html in PAGES]
    assert found == sorted((str(p or ""), raw, len(raw)) for p, raw in want)
    assert all(r["digest"] == base64.b32encode(hashlib.sha1(bytes(r["payload"])).digest()).decode() for r in got)


def test_the_smallest_id_keeps_the_payload(spark, tmp_path):
    got = {(r["page_id"], r["url"]): (r["record_type"], r["refers_to"], r["payload"] is None) for r in archive(spark, PAGES, tmp_path / "pages").collect()}
    revisit = lambda to: ("revisit", to, True)
    assert got["3", "http://a.test/2"] == ("response", None, False)
    assert got["5", "http://a.test/1"] == got["9", None] == got[None, "f"] == revisit("3") and got["6", "http://b.test/x%20y"] == revisit("4")
    assert got["8", "u%20%20WARC-Type:%20x"][0] == got["12", "e"][0] == got[None, "g"][0] == "response"


def test_files_are_series_of_records(spark, tmp_path):
    archive(spark, PAGES[:3], tmp_path / "pages")
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "pages").glob("part-*"))
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: ") and whole.endswith(b"\r\n\r\n") and whole.count(b"<p>one</p>") == 1


@pytest.mark.parametrize("copies", [0, 3000])
def test_a_payload_of_very_many_pages(spark, tmp_path, copies):
    got = archive(spark, [(i, "u", "same") for i in range(copies)], tmp_path / "pages")
    assert got.count() == copies and got.where("record_type = 'response'").count() == min(copies, 1)
    assert got.where("refers_to = '0'").count() == max(copies - 1, 0)
