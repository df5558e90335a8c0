"""Archives written, mended and read back. All pages are made up."""

import base64
import gzip
import hashlib
import io
import json

from kassa.llm import archives


def test_every_record_becomes_a_member():
    whole = [archives.record(k, f"http://a.example/{k} ü\n", b"\r\n\r\nWARC/1.1\r\n" * k, None if k % 3 else 7) for k in range(1, 9)]
    new, index = io.BytesIO(), io.BytesIO()
    assert archives.normalise(io.BytesIO(gzip.compress(b"".join(whole))), new, index) == 8
    entries = [json.loads(line) for line in index.getvalue().splitlines()]
    assert [gzip.decompress(new.getvalue()[e["offset"]:e["offset"] + e["length"]]) for e in entries] == whole
    again, _ = io.BytesIO(), io.BytesIO()
    archives.normalise(io.BytesIO(new.getvalue()), again, io.BytesIO())
    assert again.getvalue() == new.getvalue()


def test_pages_come_back(spark, tmp_path, monkeypatch):
    pages = [(k, f"http://b.example/{k}", f"<p>{k % 40}</p>" * (k % 5)) for k in range(300)] + [(900, None, None), (901, "x", ""), (902, "y", "漢\r\n\r\n" * 3), (None, "z", "gone")]
    spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, refers_to int").repartition(6).write.parquet(f"{tmp_path}/pages.parquet")
    want, first = {}, {}
    for page, _, html in pages[:-1]:
        data = (html or "").encode()
        seen = first.setdefault(data, page)
        want[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if seen == page else "revisit", None if seen == page else seen)
    got = archives.page_archives(spark, str(tmp_path)).collect()
    assert len(got) == len(want) and {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archives.page_archives(spark, str(tmp_path)).collect() == []
