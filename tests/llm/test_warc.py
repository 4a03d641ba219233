"""Archives: exact round trips, revisits, damaged files and reading by offset."""

import gzip
import io
import hashlib
import os

import pytest

from erario.llm import queries, warc

PAGES = "page_id long, url string, html string"


def made_up_pages():
    """Pages with copies, nulls, blank lines inside and a long body."""
    body = "<p>" + "same words " * 20 + "</p>\r\n\r\nWARC/1.1\r\n\r\n"
    return [(3, "http://a/ b\n", body), (7, None, body), (2, "http://c", body), (4, "x", "short"), (5, "x", "short"), (6, "x", None),
            (8, "x", ""), (9, "é", "<b>é😀</b>" * 50_000), (None, "x", "no id"), (2, "http://c", body), (-1, "y", "z" * 100), (10, "y", "z" * 100)]


def test_records_survive_the_round_trip(spark, scratch):
    pages = made_up_pages()
    spark.createDataFrame(pages, PAGES).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == data and p is not None]
        first = min(same, default=None) if len(data) >= 100 else page_id
        again = first != page_id
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, queries.page_archives(spark, scratch).collect()), key=str) == sorted(want, key=str)


def test_members_can_be_read_alone(spark, scratch):
    spark.createDataFrame(made_up_pages(), PAGES).coalesce(1).write.parquet(f"{scratch}/pages.parquet")
    warc.write_archives(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/in")
    index = warc.normalise_archives(spark, f"{scratch}/in", f"{scratch}/out")
    [name] = [n for n in os.listdir(f"{scratch}/out") if n.endswith(".gz")]
    with open(f"{scratch}/out/{name}", "rb") as f, gzip.open(f"{scratch}/in/{name}") as old:
        data, whole = f.read(), old.read()
    entries = sorted(index.collect(), key=lambda r: r.offset)
    assert len(entries) == len(made_up_pages())
    assert b"".join(gzip.decompress(data[r.offset : r.offset + r["size"]]) for r in entries) == whole
    one = warc.read_records(index.where(index["offset"] == entries[4].offset)).collect()
    assert [r.payload for r in one] == [b"short"]


def test_cut_archives_are_refused():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert list(warc.records([record[:7], record[7:] + record])) == [record, record]
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.records([record, record[:-3]]))


@pytest.mark.parametrize("missing", [1, 4, 9, 30])
def test_cut_gzip_members_are_refused(missing):
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    data = gzip.compress(record) * 2
    assert b"".join(warc.inflate(io.BytesIO(data))) == record * 2
    with pytest.raises(ValueError, match="inside a gzip member"):
        list(warc.inflate(io.BytesIO(data[:-missing])))


def test_no_pages(spark, scratch):
    spark.createDataFrame([], PAGES).write.parquet(f"{scratch}/pages.parquet")
    assert queries.page_archives(spark, scratch).count() == 0
