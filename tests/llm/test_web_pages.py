"""Main text and derived WARC records of made-up pages."""

from __future__ import annotations

import gzip
import itertools
import random
import zlib

import pytest
import zstandard

from tallyline.llm import main_text, warc
from tallyline.llm.html_blocks import page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T &amp; U</title><script>var a = "</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies on all our pages. Accept them now.</div>
<article><h1>Head  line</h1><p>First &lt;part&gt; of
the story&nbsp;here.<p>Short.<div class="ad">Buy this now! It is a long advert that ends like a sentence.</div><p>a < b, see <a href="/x?a=1&amp;b">this</a>.</p></article>
<section class="comments"><article><p>I do not agree with this at all, and I say so at length.</p></article></section>
<form><label>Mail</label></form><footer>(c) us</footer></body></html>"""
WANTED = "Head line\n\nFirst <part> of the story here.\n\nShort.\n\na < b, see this."


def test_main_text_of_pages(spark):
    odd = [None, "", "plain words only, without any markup around them at all.", "<p", "<!-- never ends", "<a href='x>y", "</></p><div>"]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate([PAGE, *odd])], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.extract(pages).collect()}
    assert rows[0].text == WANTED and rows[0].n_chars == len(WANTED)
    assert len(rows) == 8 and rows[1].text == rows[2].text == "" and rows[3].text == odd[2]


def test_stray_quotes_in_tags_lose_no_text():
    for tag in ['<div class="a"">', "<p title=don't>", '<p "a>', '<p a=x"y>', '<p a="x>y"b>', "<p a = '>' / c=/>", '<p a==">', "<p a= >"]:
        assert [b.text for b in page_blocks(f'{tag}One.</p><p id="x">Two.</p>')] == ["One.", "Two."], tag


def test_place_counts_at_any_depth():
    deep = "<div>" * 5000
    sentence = "This is a long sentence, as people write them below an article that they have read to its end."
    assert main_text.main_text(f"<article><p>{sentence}</article><section class=comments>{deep}<p>{sentence} Not me.") == sentence
    rows = "".join(f"<tr><td>a{i}<td>b{i}" for i in range(300))
    assert main_text.main_text(f"<article><table>{rows}</table></article>").split("\n\n") == [f"{x}{i}" for i in range(300) for x in "ab"]


def test_start_tags_end_what_html_implies():
    def places(html):
        found = []
        for block in page_blocks(html):
            element, names = block.element, []
            while element.parent is not None:
                names.append(element.name)
                element = element.parent
            found.append(" ".join(reversed(names)))
        return found

    assert places("<dl><dt>a<dd>b<p>c<dt>d<dd><dl><dt>e</dl>f") == ["dl dt", "dl dd", "dl dd p", "dl dt", "dl dd dl dt", "dl dd"]
    assert places("<table><thead><tr><th>a<td>b<tbody><tr><td>c<tr><td><table><tr><td>d</table>e<td><div>f<tr><td>g") == [
        "table thead tr th", "table thead tr td", "table tbody tr td", "table tbody tr td table tr td", "table tbody tr td",
        "table tbody tr td div", "table tbody tr td",
    ]
    assert places("<ul><li><div>a<li>b<ul><li>c</ul><li>d") == ["ul li div", "ul li", "ul li ul li", "ul li"]


def test_cut_costs_no_more_than_any_labelling():
    pick = random.Random(2)
    for _ in range(60):
        n = pick.randrange(1, 9)
        source, sink = ([pick.random() * 4 for _ in range(n)] for _ in range(2))
        edges = [(a, b, pick.random() * 2) for a, b in itertools.combinations(range(n), 2) if pick.random() < 0.4]

        def cost(label):
            own = sum(sink[i] if label[i] else source[i] for i in range(n))
            return own + sum(c for a, b, c in edges if label[a] != label[b])

        found = cost(main_text.minimum_cut(source, sink, edges))
        assert abs(found - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_derived_records_refer_to_their_response(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + PAGE.encode()
    response = warc.make_record([
        ("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "2026-10-01T00:00:00Z"),
        ("WARC-Target-URI", "http://example.org/a/b"), ("WARC-Payload-Digest", "sha1:ABC"),
    ], http)
    records = [(response,), (None,), (b"",), (b"junk",), (response.replace(b"WARC-Type: response", b"WARC-Type: request"),)]
    rows = {r.warc_type: r for r in warc.derived_records(spark.createDataFrame(records, "record binary")).collect()}
    assert set(rows) == {"metadata", "conversion"}
    for r in rows.values():
        headers, block = warc.split_record(bytes(r.record))
        assert headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-target-uri"] == "http://example.org/a/b"
        assert headers["x-source-payload-digest"] == "sha1:ABC" and headers["warc-date"] == "2026-10-01T00:00:00Z"
        assert headers["warc-block-digest"] == warc.digest(block) and int(headers["content-length"]) == len(block)
    facts = warc.split_record(bytes(rows["metadata"].record))[1].decode()
    assert "outlink: http://example.org/x?a=1&b\r\n" in facts and "title: T & U\r\n" in facts


@pytest.mark.parametrize("coding, encode", [
    ("gzip", gzip.compress), ("gzip", lambda b: gzip.compress(b[:300]) + gzip.compress(b[300:])), ("deflate", zlib.compress),
    ("deflate", lambda b: zlib.compress(b)[2:-4]), ("zstd", zstandard.compress), ("gzip", bytes), ("br", bytes),
    ("deflate, gzip", lambda b: gzip.compress(zlib.compress(b))),
])
def test_encoded_answers_are_read_and_their_headers_kept(coding, encode):
    encoded = encode(PAGE.encode())
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (encoded[:100], encoded[100:])) + b"0\r\n\r\n"
    head = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n"
    ids = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-IP-Address", "192.0.2.1"), ("WARC-Target-URI", "http://example.org/")]
    plain = warc.derive(warc.make_record(ids, b"HTTP/1.1 200 OK\r\n\r\n" + PAGE.encode()))
    for http in (head.encode() + b"\r\n" + encoded, head.encode() + b"Transfer-Encoding: chunked\r\n\r\n" + chunked):
        metadata, conversion = warc.derive(warc.make_record(ids, http))
        assert conversion["block_digest"] == plain[1]["block_digest"] and metadata["source_payload_digest"] == warc.digest(encoded)
        facts = warc.split_record(metadata["record"])[1].decode().split("\r\n")
        assert {"title: T & U", "outlink: http://example.org/x?a=1&b", "source-WARC-IP-Address: 192.0.2.1", "http-status-line: HTTP/1.1 200 OK",
                f"http-Content-Encoding: {coding}", "http-Set-Cookie: a=1", "http-Set-Cookie: b=2"} <= set(facts)


def test_class_names_of_wrappers_do_not_empty_a_page():
    text = "A paragraph that says enough about its subject to be the main text of a page, and ends here."
    for wrapper in ['body class="single comments-open"', 'article class="post comment-status-open"', 'div class="wrap has-sidebar"',
                    'div id="content" class="no-sidebar"', 'div class="page-with-menu"', 'section class="social science"']:
        assert main_text.main_text(f"<{wrapper}><p>{text}</p></{wrapper.split()[0]}>") == text, wrapper


def test_furniture_inside_and_around_text_goes():
    text = "A paragraph that says enough about its subject to be the main text of a page, and ends here."
    for extra in ["<button>Subscribe now</button>", '<span class="ad">Buy <span>it</span> now!</span>', "<label>Your name</label>"]:
        assert main_text.main_text(f"<article><p>{text} {extra}</p></article>") == text, extra
    for extra in ['<div class="header">The Daily Page</div>', '<div id="masthead">News since 1900.</div>', "<button>Menu</button>"]:
        assert main_text.main_text(f"<body>{extra}<article><p>{text}</p></article></body>") == text, extra
