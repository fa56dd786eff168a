"""Web archives: a round trip, revisits, and damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

from retrospect.llm import warc
from retrospect.sources.sinks import fresh_folder


def test_round_trip(spark):
    long = "é<p>\r\n\r\n" * 40
    rows = [(5, "http://a/ b\r\nX: 1", long), (3, None, long), (9, "http://c", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as size", "2 as digest").repartition(3)
    paths = warc.write_pages(pages, fresh_folder(spark, "archives"), archive_bytes=200)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(paths).collect()}
    assert sorted(got) == sorted(r[0] for r in rows)
    for page, _, html in rows:
        payload, r = (html or "").encode(), got[page]
        first = 3 if html == long and page != 3 else None
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(payload), hashlib.sha256(payload).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert bytes(r.payload) == (b"" if first else payload)
    assert got[5].url == "http://a/%20b%0D%0AX:%201" and got[3].url is None
    assert warc.read_archives(warc.write_pages(pages.limit(0), fresh_folder(spark, "archives"))).count() == 0


def test_damage_is_reported():
    # Records made up for the test, then damaged on purpose.
    digest = hashlib.sha256(b"body").hexdigest()
    good = warc.record(1, "u", b"body", 4, digest, None, "2020-01-01T00:00:00Z")
    wrong = warc.record(2, "u", b"bodx", 4, digest, None, "2020-01-01T00:00:00Z")
    short = gzip.compress(gzip.decompress(good).replace(b"Content-Length: 82", b"Content-Length: 102"))
    problems = lambda data: [r[-2] for r in warc.Reader(io.BytesIO(data))]
    assert problems(good + wrong + good) == [None, "the payload does not match its digest", None]
    assert problems(good + good[:-30])[0] is None and problems(good + good[:-30])[1] is not None
    assert problems(good + b"junk")[1] is not None
    # A wrong length costs one record, not those after it.
    lost = problems(short + good + good)
    assert lost[0] is not None and lost[1:] == [None, None]
    assert [p is None for p in problems(gzip.compress(b"x" * 3_000_000) + gzip.compress(b"") + good)] == [False, False, True]


def test_digests_are_checked_by_their_label():
    digest = hashlib.sha256(b"body").hexdigest()
    good = gzip.decompress(warc.record(1, "u", b"body", 4, digest, None, "2020-01-01T00:00:00Z"))
    forms = {
        "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode(): (None, True),
        "SHA-1:" + hashlib.sha1(b"body").hexdigest().upper(): (None, True),
        "md5:" + hashlib.md5(b"bodx").hexdigest(): ("the payload does not match its digest", True),
        "blake9:abc": (None, False),
    }
    for stated, want in forms.items():
        (r,) = warc.Reader(io.BytesIO(gzip.compress(good.replace(f"sha256:{digest}".encode(), stated.encode()))))
        assert r[-2:] == want and r[5] == digest
