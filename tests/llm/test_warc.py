import gzip
import io
import os

import pytest
from tasador.llm.warc import archived_pages, arrow_uri, digest_of, format_record, members, parse_record, read_archives, write_archives


def test_every_stored_page_comes_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    first = {}
    for page in pages:
        first[page.html] = min(page.page_id, first.get(page.html, page.page_id))
    expected = []
    for page in pages:
        payload, origin = (page.html or "").encode(), first[page.html]
        revisit = origin != page.page_id
        expected.append((page.page_id, len(payload), digest_of(payload), "revisit" if revisit else "response", origin if revisit else None))
    assert sorted(map(tuple, archived_pages(spark, folder).collect())) == sorted(expected)


def test_round_trip_of_odd_pages(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [(3, "http://a/b c\r\nWARC-Type: x", long), (1, "http://a", long), (2, None, None), (4, "u", ""), (5, "u", "one"), (5, "u", "one"),
            (None, "v", "one"), (None, None, "alone")]
    pages = spark.createDataFrame([(*r, b"x") for r in rows], "page_id long, url string, html string, payload binary")
    archives = write_archives(pages, f"file:{tmp_path}/out")
    found = read_archives(archives).collect()
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in found)
    assert kinds == sorted([("3", "revisit", 1), ("1", "response", None), ("2", "response", None), ("4", "revisit", 2), ("5", "response", None),
                            ("5", "response", None), ("None", "revisit", 5), ("None", "response", None)], key=lambda k: k[:2])
    by_id = {r.page_id: r for r in found}
    assert bytes(by_id[1].payload).decode() == long and by_id[3].payload is None
    assert by_id[3].url == "http://a/b%20c%0D%0AWARC-Type:%20x" and by_id[3].payload_bytes == len(long.encode())
    # Any gzip reader can open an archive.
    assert all(gzip.open(r.path.removeprefix("file:")).read(5) == b"WARC/" for r in archives.collect())
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_damaged_records_are_refused():
    packed = format_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    record, = members(io.BytesIO(packed))
    assert parse_record(record)["payload"] == b"payload"
    for damaged in (record.replace(b"payload\r", b"pAyload\r"), record[:-5], b"x" + record):
        with pytest.raises(ValueError):
            parse_record(damaged)
    with pytest.raises(ValueError):
        list(members(io.BytesIO(packed[:-12])))


@pytest.mark.parametrize(("path", "uri"), [
    ("s3a://bucket/a b", "s3://bucket/a b"), ("dbfs:/tmp/x", "/dbfs/tmp/x"), ("dbfs:///tmp/x", "/dbfs/tmp/x"), ("file:///tmp/x", "/tmp/x"),
    ("hdfs://host:8020/x", "hdfs://host:8020/x"), ("/tmp/x", "/tmp/x"),
])
def test_names_of_file_systems(path, uri):
    assert arrow_uri(path) == uri
