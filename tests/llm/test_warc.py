import glob
import gzip
import re
import time
import zlib

import pytest

from sheetwise.llm.warc import derivatives, derive_records, digest, plain_text, write_records

PAGE = "<title>A &amp; B</title><!-- no --><p>Grüße<b> you</b></p>".encode()
TEXT = "A & B\nGrüße you"


def response(body, *headers, number=1):
    """A made-up archived response."""
    http = "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", *headers, "", ""]).encode() + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def chunked(body, size=11):
    parts = [body[i:i + size] for i in range(0, len(body), size)] + [b""]
    return b"".join(b"%x;name=1\r\n%s\r\n" % (len(p), p) for p in parts)


CODED = {
    "gzip": (gzip.compress(PAGE), "Content-Encoding: gzip"),
    "two members": (gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:]), "Content-Encoding: gzip"),
    "deflate": (zlib.compress(PAGE), "Content-Encoding: deflate"),
    "raw deflate": (zlib.compress(PAGE)[2:-4], "Content-Encoding: deflate"),
    "chunked": (chunked(PAGE), "Transfer-Encoding: chunked"),
    "chunked gzip": (chunked(gzip.compress(PAGE)), "Content-Encoding: gzip", "Transfer-Encoding: chunked"),
    "header kept, body stored plain": (PAGE, "Content-Encoding: gzip", "Transfer-Encoding: chunked"),
    "unknown encoding, body stored plain": (PAGE, "Content-Encoding: br"),
}


@pytest.mark.parametrize("body, headers", [(b, h) for b, *h in CODED.values()], ids=CODED)
def test_bodies_are_decoded(body, headers):
    about, text = derivatives(response(body, *headers))
    assert text[7].endswith("\r\n\r\n" + TEXT)
    assert about[6] == text[6] == digest(body)  # of what was archived


def test_unreadable_bodies_give_metadata_alone():
    assert [r[0] for r in derivatives(response(b"\x8b\x01\x02", "Content-Encoding: br"))] == ["metadata"]


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<style ", "<p", "< ", "&", "</script", "<!-- -->", "\n ", "<"])
def test_long_broken_pages_take_little_time(piece):
    start = time.monotonic()
    plain_text(piece * (4_000_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_hidden_parts_go():
    assert plain_text("a<script>b</SCRIPT >c<!--d--><!-- e <style>f</style>g") == "a c <!-- e g"
    assert plain_text("a<script>x<!--</script>b--> c") == "a b--> c"


def test_written_records_can_be_read_back(spark, scratch_dir):
    df = spark.createDataFrame([(i, response(f"<p>é {i}".encode(), number=i)) for i in range(20)] + [(20, None)], "type int, response binary")
    records = derive_records(df.repartition(3))
    write_records(records, f"{scratch_dir}/warc")
    found = []
    for path in glob.glob(f"{scratch_dir}/warc/*.gz"):
        rest = gzip.open(path).read()
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            found.append((re.search(rb"WARC-Refers-To: <urn:uuid:(\d+)>", head)[1], rest[:size]))
            assert rest[size:size + 4] == b"\r\n\r\n"
            rest = rest[size + 4:]
    assert len(found) == 40
    assert {(int(n), block.decode()) for n, block in found if block.startswith("é".encode())} == {(i, f"é {i}") for i in range(20)}
