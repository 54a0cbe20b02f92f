"""Derived WARC records: metadata and plain text of archived web responses.

Every response gives a ``metadata`` record (title, links, source headers and
digest) and, if it holds text, a ``conversion`` record with the text alone.  Both
refer to the response by its id and to each other, so each can be traced back.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Comments, hidden elements and tags; what is not closed runs to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title)\b[^>]*(?:>(.*?)(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?[a-z][a-z0-9]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
_LINK = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
#: Elements that do not end the line they stand in.
INLINE = frozenset("a abbr b bdi bdo cite code em i kbd mark q s samp small span strong sub sup u var wbr font".split())
FIELDS = ("record_type", "record_id", "refers_to", "source_digest", "record")


def page_text(page: str) -> tuple[str, str, list[str]]:
    """Title, visible text and link targets of an HTML page."""
    titles, links = [], []

    def seen(match: re.Match) -> str:
        hidden, content, tag, attributes = match.groups()
        if hidden and hidden.lower() == "title":
            titles.append(content or "")
        if not tag:
            return " "
        tag = tag.lower()
        if tag == "a" and (link := _LINK.search(attributes)):
            links.append(html.unescape(next(x for x in link.groups() if x is not None)).strip())
        return "" if tag.lstrip("/") in INLINE else "\n"

    text = html.unescape(_MARKUP.sub(seen, page))
    text = _LINES.sub("\n", _BLANKS.sub(" ", text)).strip()
    title = " ".join(html.unescape(titles[0]).split()) if titles else ""
    return title, text, links


def _unchunked(body: bytes) -> bytes:
    """The chunks of a body put together; what is not in chunks is kept as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join([*parts, body[at:]])


def _decompressed(body: bytes) -> bytes:
    """All members of a compressed body, up to the first that cannot be read."""
    parts, rest = [], body
    while rest:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else body  # kept as it is


def _response(data: bytes) -> tuple[list[str], dict[str, str], bytes]:
    """Header lines, headers by lower-case name, and the body without its encodings."""
    if not data.startswith(b"HTTP/"):
        return [], {}, data
    head, _, body = data.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        body = _decompressed(body)
    return lines, headers, body


def _decoded(headers: dict[str, str], body: bytes) -> str:
    named = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, own: str, other: str | None, source: dict, mime: str, content: bytes) -> bytes:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": own,
        "WARC-Refers-To": source["record_id"],
        "WARC-Concurrent-To": other,
        "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["date"],
        "WARC-Block-Digest": "sha1:" + hashlib.sha1(content).hexdigest(),
        "Content-Type": mime,
        "Content-Length": str(len(content)),
    }
    lines = [f"{k}: {_one_line(v)}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + content + b"\r\n\r\n"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def derived(source: dict) -> list[tuple[str, str, bytes]]:
    """Kind, id and bytes of the records derived from one response."""
    lines, headers, body = _response(source["http"] or b"")
    mime = headers.get("content-type", "text/html").split(";")[0].strip().lower()
    ids = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source["record_id"]} {k}')}>" for k in ("metadata", "conversion")}
    readable = mime.startswith("text/") or mime in ("application/xhtml+xml", "application/xml")
    title, text, links = "", "", []
    if readable:
        text = _decoded(headers, body)
        if "html" in mime or "xml" in mime:
            title, text, links = page_text(text)
    fields = [("title", title)] if title else []
    fields += [("source-digest", source["digest"])] if source["digest"] else []
    fields += [("source-header", line) for line in lines]
    for link in dict.fromkeys(links):
        try:
            fields.append(("outlink", urljoin(source["target_uri"] or "", link)))
        except ValueError:  # not an address
            fields.append(("outlink", link))
    about = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields).encode("utf-8", "replace")
    other = ids["conversion"] if readable else None
    found = [("metadata", ids["metadata"], _record("metadata", ids["metadata"], other, source, "application/warc-fields", about))]
    if readable:
        content = text.encode("utf-8", "replace")
        found.append(("conversion", other, _record("conversion", other, ids["metadata"], source, "text/plain; charset=utf-8", content)))
    return found


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Metadata and conversion records of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (as in the WARC
    header), ``digest`` (of the payload) and ``http`` (the response as bytes, headers
    included).  Returns a row for each derived record: the columns in ``keep``,
    ``record_type``, ``record_id``, ``refers_to``, ``source_digest`` and the whole
    ``record``.  A response that is not text gives a metadata record only.  A null or
    empty response gives an empty conversion; a row without a ``record_id`` gives nothing, as
    nothing could refer to it.  Repeated responses give repeated records with equal ids.
    """
    needed = ["record_id", "target_uri", "date", "digest", "http"]
    schema = T.StructType([responses.schema[c] for c in keep])
    for name in FIELDS:
        schema.add(name, "binary" if name == "record" else "string")

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = part.select(range(len(keep), part.num_columns)).to_pylist()
                found = [(k, *record) for k, row in enumerate(rows) for record in derived(row)]
                at = [x[0] for x in found]
                columns = [c.take(pa.array(at, pa.int64())) for c in part.columns[: len(keep)]]
                columns += [pa.array([x[k] for x in found], pa.string()) for k in (1, 2)]
                columns += [pa.array([rows[k][name] for k in at], pa.string()) for name in ("record_id", "digest")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([x[3] for x in found], pa.binary())], schema.names)

    inputs = responses.where("record_id is not null")
    return inputs.select(*[inputs[c].alias(f"kept_{c}") for c in keep], *needed).mapInArrow(built, schema)
