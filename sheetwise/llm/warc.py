"""Metadata and plain-text records derived from archived web responses.

Each WARC response record gives a ``metadata`` record, which lists where the response came from, its HTTP
status, headers and digests, and, if it is text, a ``conversion`` record with the plain text.
Both refer to the response by its record id, so they can be kept in files of their own.  Digests are those of the
response as archived; the text is taken from the unpacked body.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.arrow import short_batches

_HIDDEN = re.compile(r"<!--|<(script|style|template|noscript)\b", re.I)
_HIDDEN_ENDS = {"": re.compile("-->")} | {n: re.compile(rf"</{n}\s*>", re.I) for n in ("script", "style", "template", "noscript")}
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|title|pre|blockquote)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_COLUMNS = ["type", "record_id", "refers_to", "target_uri", "date", "block_digest", "source_payload_digest", "record"]


def _visible(page: str) -> str:
    """A page without comments, scripts and the like; what isn't closed stays.  Takes time in proportion to the page."""
    out, at, never_closed = [], 0, set()
    for found in _HIDDEN.finditer(page):
        kind = (found[1] or "").lower()
        if found.start() < at or kind in never_closed:
            continue
        end = _HIDDEN_ENDS[kind].search(page, found.end())
        if end:
            out += [page[at:found.start()], " "]
            at = end.end()
        else:
            never_closed.add(kind)
    return "".join(out) + page[at:]


def plain_text(page: str) -> str:
    """Visible text of an HTML page: one line per block, runs of blanks as one."""
    page = _TAG.sub("", _BREAKS.sub("\n", _visible(page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(page))).strip()


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _fields(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and named fields of a header; folded lines continue the field before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    return lines[0], [(n.strip(), v.strip()) for n, s, v in (line.partition(":") for line in lines[1:]) if s]


def _split(block: bytes) -> tuple[bytes, bytes]:
    found = re.search(rb"\r?\n\r?\n", block)
    return (block[:found.start()], block[found.end():]) if found else (block, b"")


def _unchunked(body: bytes) -> bytes | None:
    """A body sent in chunks as one, as far as it goes; None if it isn't one."""
    out, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip()
        if end < 0 or not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            return b"".join(out) if out else None
        if not int(size, 16):
            break
        out.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(out)


def _inflated(body: bytes) -> bytes | None:
    """A gzip or deflate body unpacked, as far as it goes; None if it isn't one."""
    for bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        out, rest = [], body
        try:
            while rest:  # a gzip file may have several members
                part = zlib.decompressobj(bits)
                out.append(part.decompress(rest))
                rest = part.unused_data
        except zlib.error:
            pass
        if any(out):
            return b"".join(out)
    return None


def decoded(payload: bytes, headers: list[tuple[str, str]]) -> bytes | None:
    """The page as its server meant it: unchunked and unpacked.

    Archives often keep these headers although they stored the plain body, so a body that doesn't fit them is taken as it
    is.  None for encodings that can't be read here.
    """
    named = {n.lower(): v.lower() for n, v in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        whole = _unchunked(payload)
        payload = payload if whole is None else whole
    for encoding in reversed([e.strip() for e in named.get("content-encoding", "").split(",")]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            whole = _inflated(payload)
            payload = payload if whole is None else whole
        elif encoding not in ("", "identity") and b"<" not in payload[:1000]:
            return None
    return payload


def _record(kind: str, source: dict, content_type: str, text: str) -> tuple:
    block = text.encode("utf-8", "replace")
    refers = source.get("warc-record-id", "")
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers}')}>"
    head = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers), ("WARC-Target-URI", source.get("warc-target-uri", "")),
            ("WARC-Date", source.get("warc-date", "")), ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    record = "WARC/1.0\r\n" + "".join(f"{n}: {v}\r\n" for n, v in head if v) + "\r\n" + block.decode()
    return (kind, own, refers or None, source.get("warc-target-uri"), source.get("warc-date"), head[5][1], source["payload-digest"], record)


def derivatives(response: bytes | None) -> list[tuple]:
    """The records derived from one WARC response record; none from other kinds or from what isn't a record."""
    head, block = _split(response or b"")
    version, fields = _fields(head)
    source = {n.lower(): v for n, v in reversed(fields)}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block
    http, payload = _split(block)
    status, headers = _fields(http)
    source["payload-digest"] = source.get("warc-payload-digest") or digest(payload)
    about = [("source-block-digest", source.get("warc-block-digest") or digest(block)), ("source-payload-digest", source["payload-digest"]),
             ("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers)]
    out = [_record("metadata", source, "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about))]
    kind = next((v for n, v in headers if n.lower() == "content-type"), "text/html")
    payload = decoded(payload, headers) if re.match(r"text/|application/xhtml", kind, re.I) else None
    if payload is not None:
        named = _CHARSET.search(kind)
        try:
            text = payload.decode(named[1] if named else "utf-8", "replace")
        except LookupError:
            text = payload.decode("utf-8", "replace")
        is_page = re.match(r"text/html|application/xhtml", kind, re.I)
        out.append(_record("conversion", source, "text/plain; charset=utf-8", plain_text(text) if is_page else text))
    return out


def _derive(batches):
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            owner, rows = [], []
            for i, response in enumerate(part.column("response").to_pylist()):
                found = derivatives(response)
                owner += [i] * len(found)
                rows += found
            if rows:
                yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(owner)), *(pa.array(c, pa.string()) for c in zip(*rows))], ["row", *_COLUMNS])


def derive_records(responses: DataFrame, response: str = "response") -> DataFrame:
    """Derive metadata and conversion records from whole WARC response records (binary).

    Returns a row per derived record: ``row`` (the other input columns as a struct), its ``type``, ids, digests and
    ``record``, the record's text as it stands in a file.  Ids depend on the source's id alone, so a repeated run
    gives the same records.  Rows that are null, empty or no response records give nothing; an empty page gives an empty conversion.
    """
    short_batches(responses.sparkSession)
    others = [F.col(c) for c in responses.columns if c != response]
    rows = responses.select(F.struct(*others).alias("row") if others else F.struct(F.lit(None).cast("int").alias("none")).alias("row"), F.col(response).alias("response"))
    schema = "row " + rows.schema["row"].dataType.simpleString() + "".join(f", {c} string" for c in _COLUMNS)
    return rows.mapInArrow(_derive, schema)


def write_records(records: DataFrame, folder: str) -> None:
    """Write derived records as WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
