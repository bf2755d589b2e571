"""Page extraction, URL filter, archive records and personal data."""

from __future__ import annotations

import itertools
import json
import random
import re
from html import unescape

from vigil.llm import extraction, pii, url_filter, warc


def test_main_text_is_the_article(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    for row in extraction.extract(pages).collect():
        article = re.search(r"<article>(.*?)</article>", row.html or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(unescape(re.sub(r"<[^>]+>", " ", part)).split()) for part in parts]
        assert row.text == "\n".join(line for line in lines if line)
        assert row.n_chars == len(row.text)


def test_broken_markup_and_furniture():
    page = """<div class="cookie-notice">We use cookies, and you accept them.</div><main><h1>Title</h1>
    <p>First &amp; <i>second</i><br>line<p>Open paragraph.<div class="comments"><p>Nice post, thank you!</p></div></main>
    <script>if (a<b) { "</p>" }</script><aside>Other stories that you may like to read today.</aside>"""
    assert extraction.main_text(page) == "Title\nFirst & second line\nOpen paragraph."
    for odd in ("", "<", "<p" * 50, "<script>" * 50, "<!-- open", "</p></p>", "<a href='x" * 20):
        extraction.main_text(odd)


def test_cut_is_the_minimum():
    dice = random.Random(3)
    for _ in range(200):
        n = dice.randint(1, 8)
        costs = [dice.uniform(-3, 3) for _ in range(n)]
        links = [(a, b, dice.uniform(0, 3)) for a in range(n) for b in range(a) if dice.random() < 0.4]

        def price(labels):
            ends = sum(max(c, 0) if not keep else max(-c, 0) for c, keep in zip(costs, labels))
            return ends + sum(w for a, b, w in links if labels[a] != labels[b])

        best = min(map(price, itertools.product([False, True], repeat=n)))
        assert abs(price(extraction.minimum_cut(costs, links)) - best) < 1e-6


def test_urls(spark):
    urls = ["http://WWW.Example.NET/en/1?x", "https://a.net/x", "http://a.net?x", "http://net/", "http://xnet/",
            "http://x.example.com/de/", "http://b.org/fr/1#/", None, "no url", "http://casinowin.example.org/en/",
            "ftp://the.example.org/en/", "://", *[f"http://freebets.example.org/en/{k}" for k in range(10)]]
    pages = spark.createDataFrame([(k, u, "<p>the win of the people</p>" * 50) for k, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    segmenter = url_filter.fit_segmenter(pages)
    assert segmenter.split("casinowin") == ("casino", "win")
    found = url_filter.judge(pages, segmenter, url_filter.fit_bayes(pages, segmenter))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows[0] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[1] == ("a.net", "/x", "net/", "block")
    assert rows[2][:3] == ("a.net", "", None)
    assert rows[3][2:] == ("net/", "block") and rows[4][2] is None
    assert rows[5][2:] == ("example.com/de/", "block") and rows[6][2:] == ("org/fr/", "allow")
    assert rows[7][:3] == rows[8][:3] == rows[11][:3] == ("", "", None)
    assert rows[9][3] == "block" and rows[10][3] == "allow"


def test_rare_words_of_large_tables_count(spark):
    """60,000 made-up words are all more frequent than those that decide."""
    common = ["".join(w) for w in itertools.islice(itertools.product("bcdfghjklmnpqrst", repeat=4), 60_000)]
    rows = [("http://a.example/" + "/".join(common), " ".join(common))] * 4
    rows += [(f"http://zephyr.example/casino/{k}", "zephyr lagoon casino") for k in range(3)]
    rows += [("http://zephyrlagoon.example/", "")]
    pages = spark.createDataFrame(rows, "url string, html string")
    segmenter = url_filter.fit_segmenter(pages)
    assert segmenter.split("zephyrlagoon") == ("zephyr", "lagoon")
    found = url_filter.judge(pages, segmenter, url_filter.fit_bayes(pages, segmenter))
    assert {r.host: r.verdict for r in found.select("host", "verdict").distinct().collect()} == {
        "a.example": "allow", "zephyr.example": "block", "zephyrlagoon.example": "block"}


def test_archive_records_round_trip(spark):
    """The responses are made up for the test."""
    rows = [("<urn:uuid:1>", "http://a/", "2024-03-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: b: c\r\n",
             "<title>T</title><p>é &lt;b</p><a href='/x'>go</a>".encode(), "sha1:KEPT"),
            (None, None, None, None, None, None)]
    schema = "record_id string, target_uri string, date string, http_headers string, payload binary, payload_digest string"
    made = warc.derive(spark.createDataFrame(rows, schema)).collect()
    assert [r.record_type for r in made] == ["metadata", "conversion"] * 2
    about = json.loads(made[0].content)
    assert about["payload-digest"] == "sha1:KEPT" and about["http-headers"] == [["X-A", "b: c"]]
    assert about["links"] == ["/x"] and made[1].content == "é <b\ngo"
    assert made[0].refers_to == made[1].refers_to == "<urn:uuid:1>" and made[2].refers_to is None
    assert len({r.record_id for r in made}) == 4
    for record in made:
        head, _, rest = warc.serialised(record.asDict()).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        assert block.decode() == record.content and rest[len(block):] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == warc.digest(block)


def test_archive_records_follow_the_content_type(spark):
    """The responses are made up for the test."""
    code = b"if a<b and c>d then"
    rows = [("text/plain; charset=latin-1", code + b" \xe9"), ("image/png", b"\x89PNG<p>"), ("TEXT/HTML", b"<p>a<br>b"), (None, code),
            (None, b"\0<p>"), (None, b"<html>x"), ("text/html\r\nContent-Encoding: gzip", b"\x1f\x8b"), ("application/json", b'{"a": 1}')]
    responses = spark.createDataFrame([
        (str(k), None, None, f"HTTP/1.1 200 OK\r\n{f'content-type: {kind}' if kind else ''}", body, None)
        for k, (kind, body) in enumerate(rows)],
        "record_id string, target_uri string, date string, http_headers string, payload binary, payload_digest string")
    made = warc.derive(responses).collect()
    assert sorted(r.refers_to for r in made if r.record_type == "metadata") == [str(k) for k in range(len(rows))]
    assert {r.refers_to: r.content for r in made if r.record_type == "conversion"} == {
        "0": code.decode() + " é", "2": "a b", "3": code.decode(), "5": "x", "7": '{"a": 1}'}


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def count(text):
    return sum(c.isdigit() for c in text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
    "card": (r"[0-9]([ \-]?[0-9])+", lambda t: 16 <= count(t) <= 19 and luhn(t)),
    "phone": (r"\+[0-9][ ().0-9\-]+[0-9]", lambda t: 8 <= count(t) <= 15),
}
#: All addresses and numbers are made up for the test.
SPANS = ["a@b.c@d.e.f x@y a@b.com_x@d.e", "1.2.3.4.5.6.7.8 300.1.2.3 1.2.3 0001.2.3.004", "4111 1111-1111 1111 x",
         "4111111111111111 5", "+1 (555) 123-4567 2024 and +12 345", "", None, "é +49 30 1234567é x.y@z.de", "@ + .",
         "9" * 5000 + " " + "a" * 5000, "10.0.0.1" * 3]


def test_strict_spans_equal_plain_patterns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**9 + k, t) for k, t in enumerate(SPANS)], docs.schema))
    detector = pii.fit(docs)
    for row in pii.find(docs, detector).collect():
        wanted = [(k, m.start(), m.end()) for k, (pattern, fits) in enumerate(PLAIN.values())
                  for m in re.finditer(pattern, row.text or "") if fits(m[0])]
        assert [tuple(s) for s in row.strict_spans] == wanted
        assert set(wanted) <= {tuple(s) for s in row.spans}
    clean = {r.doc_id - 10**9: r.text for r in pii.redact(docs, detector).filter(f"doc_id >= {10**9}").collect()}
    assert clean[4] == "[PHONE] and +12 345" and clean[7] == "é [PHONE]é [EMAIL]" and clean[6] is None
    assert pii.redact(docs.limit(0), detector).count() == 0
