"""Web archives: round trip of every page, and archives that others wrote."""

import gzip
import hashlib
import os

import pytest

from tablelearn.llm import warc

SCHEMA = "page_id long, url string, html string, archive int"


def test_every_page_comes_back(spark, scratch):
    long_text = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    rows = [
        (1, "http://a/\r\nb", long_text, 0), (5, "http://b/", long_text, 0), (3, None, long_text, 0),
        (4, "http://c/", "short", 0), (6, "http://d/", "short", 0), (7, "http://e/", None, 0),
        (8, "http://f/", "", 0), (None, "http://g/", "x", 0), (9, "u", "y" * 300_000, 0), (9, "u", "y" * 300_000, 0),
    ]
    folder = os.path.join(scratch, "pages")
    archives = warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder)
    index = warc.normalise(archives, folder)
    got = warc.read_pages(index).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    want = []
    for page_id, url, html, _ in rows:
        data = (html or "").encode()
        revisit = html == long_text and page_id != 5
        url = url and url.replace("\r\n", "%0D%0A")
        want.append((page_id, url, "revisit" if revisit else "response", 5 if revisit else None,
                     len(data), hashlib.sha1(data).hexdigest(), None if revisit else data))
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    for archive, offset, length in index.select("archive", "offset", "length").collect():
        with open(archive.removeprefix("file:"), "rb") as file:
            file.seek(offset)
            assert gzip.decompress(file.read(length)).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, scratch):
    folder = os.path.join(scratch, "none")
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_pages(warc.normalise(archives, folder)).count() == 0


def test_an_archive_cut_short_is_an_error():
    record = warc.page_record(1, "http://a/", b"payload", None, "2024-01-01T00:00:00Z")
    assert list(warc.split_records(iter([record[:9], record[9:] + record[:40], record[40:]]))) == [record, record]
    with pytest.raises(ValueError):
        list(warc.split_records(iter([record, record[:-5]])))
