"""WARC derivatives: metadata and plain-text conversion records of archived responses."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vigil.llm.markup import Tag, tags
from vigil.llm.page_blocks import blocks
from vigil.llm.text import slices

#: What :func:`derive` reads; http_headers is the response's header block as text, payload its body.
RESPONSE = ("record_id", "target_uri", "date", "http_headers", "payload", "payload_digest")
RECORD = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "content_type string, source_digest string, block_digest string, content_length long, content string")
LINK = re.compile(r"""(?:^|\s)href\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)
HTML_TYPES = ("text/html", "application/xhtml+xml")
#: Types beside text/* whose content is text, by their end.
TEXT_TYPES = ("json", "xml", "javascript")
LOOKS_LIKE_HTML = re.compile(rb"<(?:!doctype|html|head|body|title|meta|div|p|a|h1)[\s>]", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(content: bytes) -> str:
    """``sha1:`` and the base-32 digest, as web archives write it."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def decoded(payload: bytes, headers: str) -> str:
    """The body as text, by the charset of the headers, else UTF-8; undecodable bytes are replaced."""
    named = CHARSET.search(headers)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def kind_of(lines: list[tuple[str, str]], payload: bytes) -> str:
    """``html``, ``text`` or ``binary``, by the Content-Type header; without one, by the content.

    Compressed content counts as binary.
    """
    header = {name.lower(): value.lower() for name, value in lines}
    if header.get("content-encoding", "identity") not in ("", "identity"):
        return "binary"
    named = header.get("content-type", "").partition(";")[0].strip()
    if not named:
        return "binary" if b"\0" in payload else "html" if LOOKS_LIKE_HTML.search(payload) else "text"
    if named in HTML_TYPES:
        return "html"
    return "text" if named.startswith("text/") or named.endswith(TEXT_TYPES) else "binary"


def title_and_links(html: str, found: list[Tag]) -> tuple[str | None, list[str]]:
    """The text of the first title element and the targets of all links."""
    title, links, opened = None, [], None
    for tag in found:
        if tag.name == "title" and title is None:
            if tag.closing and opened is not None:
                title = " ".join(html[opened:tag.start].split())
            elif not tag.closing:
                opened = tag.end
        elif tag.name == "a" and not tag.closing:
            links += [url.strip("\"'") for url in LINK.findall(tag.attributes)[:1]]
    return title, links


def derived(response: dict) -> list[dict]:
    """The records made from one response: its metadata and, if it has text, that text."""
    headers, payload = response["http_headers"] or "", response["payload"] or b""
    lines = [(name.strip(), value.strip()) for name, colon, value in (
        line.partition(":") for line in headers.splitlines()) if colon]
    kind = kind_of(lines, payload)
    content = "" if kind == "binary" else decoded(payload, headers)
    found = list(tags(content)) if kind == "html" else []
    title, links = title_and_links(content, found)
    metadata = {
        "http-status-line": headers.splitlines()[0] if headers.strip() else None,
        "http-headers": lines,
        "payload-length": len(payload),
        "payload-digest": response["payload_digest"] or digest(payload),
        "title": title,
        "links": links,
    }
    wanted = [("metadata", "application/json", json.dumps(metadata, ensure_ascii=False))]
    if kind != "binary":
        text = "\n".join(block.text for block in blocks(content, found)) if kind == "html" else content
        wanted.append(("conversion", "text/plain", text))
    made = []
    for record_type, content_type, text in wanted:
        source = response["record_id"] or f"{response['target_uri']} {response['date']} {metadata['payload-digest']}"
        block = text.encode("utf-8", "replace")
        made.append({
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {source}')}>",
            "record_type": record_type,
            "refers_to": response["record_id"],
            "target_uri": response["target_uri"],
            "date": response["date"],
            "content_type": content_type,
            "source_digest": metadata["payload-digest"],
            "block_digest": digest(block),
            "content_length": len(block),
            "content": block.decode(),
        })
    return made


def derive(responses: DataFrame) -> DataFrame:
    """A ``metadata`` record per response and a ``conversion`` record for those with text, both referring to it.

    The metadata record holds the source's headers, digest, title and links
    as JSON. The conversion record holds the visible text of an HTML page, one
    block per line, or any other text as it is. Images and other binary or
    compressed content have no conversion record.
    Record ids derive from the source's id, so a rerun makes the same ones.
    A missing payload digest is computed. A response without id keeps a null
    ``refers_to``; null headers and payloads count as empty. Further columns
    are ignored.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "payload"):
                made = [record for response in batch.to_pylist() for record in derived(response)]
                yield pa.RecordBatch.from_pydict({
                    n: pa.array([r[n] for r in made], pa.int64() if n == "content_length" else pa.string())
                    for n in names})

    return responses.select(*RESPONSE).mapInArrow(run, RECORD)


def serialised(record: dict) -> bytes:
    """One derived record in the archive's file format: version line, headers, empty line, block, two line ends."""
    headers = {
        "WARC-Type": record["record_type"], "WARC-Record-ID": record["record_id"],
        "WARC-Refers-To": record["refers_to"], "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"],
        "WARC-Block-Digest": record["block_digest"], "Content-Type": record["content_type"],
        "Content-Length": record["content_length"],
    }
    lines = ["WARC/1.0", *(f"{name}: {value}" for name, value in headers.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode() + record["content"].encode() + b"\r\n\r\n"
