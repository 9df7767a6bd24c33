"""Pages made up for the tests, archived and read back."""

import base64
import hashlib
import io

import pytest

from scoutlake.llm.web_archive import read_archive, record_bytes, write_archive

PAGES = "page_id long, url string, html string, digest string, payload string"


def archive(spark, rows, folder, **how):
    write_archive(spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES).repartition(4), folder, **how)
    return record_bytes(read_archive(spark, folder)).collect()


def parse(record: bytes):
    """Header fields, HTTP header and payload of one record in a WARC file."""
    stream = io.BytesIO(record)
    assert stream.readline() == b"WARC/1.1\r\n"
    fields = {}
    while (line := stream.readline()) != b"\r\n":
        name, value = line.decode().rstrip("\r\n").split(": ", 1)
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    assert stream.read() == b"\r\n\r\n"
    http, _, payload = block.partition(b"\r\n\r\n")
    assert http.startswith(b"HTTP/1.1 200 OK\r\n")
    return fields, payload


def digest(html):
    return "sha1:" + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_round_trip(spark, out_dir, least_bytes):
    shared = "<p>All the same ünïcode\r\n\r\nWARC-Type: no</p>"
    rows = [(i, f"https://a.example/{i}", shared if i % 3 == 0 else f"<p>{i}</p>") for i in range(300)]
    rows += [(400, None, None), (401, "https://b.example/\r\nWARC-Type: x", ""), (402, "", "ab"), (403, "x", "ab"), (None, "n", "ab"), (None, "n", "alone"),
             (404, "x", "long " * 200_000), (405, "x", "\x00\x7f")]
    rows += [(299, "https://a.example/299", "<p>299</p>"), (403, "x", "ab"), (0, "https://a.example/0", shared)]  # repeated rows
    got = archive(spark, rows, f"{out_dir}/a", least_bytes=least_bytes)
    assert sorted((r.page_id or -1, bytes(r.payload)) for r in got) == sorted((i or -1, (h or "").encode()) for i, _, h in rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    urls = {i: u for i, u, _ in rows}
    for r in got:
        fields, payload = parse(bytes(r.record))
        html = bytes(r.payload).decode()
        revisits = len(r.payload) >= least_bytes and last[html] != (-1 if r.page_id is None else r.page_id)
        assert fields["WARC-Type"] == ("revisit" if revisits else "response")
        assert payload == (b"" if revisits else r.payload)
        assert fields.get("WARC-Refers-To") == (f"<urn:page:{last[html]}>" if revisits else None)
        assert fields["WARC-Payload-Digest"] == digest(html)
        assert fields.get("WARC-Target-URI") == (urls[r.page_id].replace("\r\n", "%0D%0A") if urls[r.page_id] is not None else None)
    stored = spark.read.parquet(f"{out_dir}/a/payloads")
    assert stored.count() == len(last)


def test_empty_table_and_damaged_payload(spark, out_dir):
    assert archive(spark, [], f"{out_dir}/a") == []
    archive(spark, [(1, "u", "text")], f"{out_dir}/b")
    broken = spark.read.parquet(f"{out_dir}/b/payloads").selectExpr("digest", "cast('other' as binary) payload")
    broken.write.parquet(f"{out_dir}/c/payloads")
    spark.read.parquet(f"{out_dir}/b/headers").write.parquet(f"{out_dir}/c/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{out_dir}/c").collect()
