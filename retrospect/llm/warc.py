"""Web archives (WARC 1.1): writing pages as records, and reading archives back.

Every record is a gzip member of its own, as readers of such files expect, so an
archive can be read from the start of any record.  A page whose payload
equals that of another becomes a revisit record that only points to it.

Tasks write archives through pyarrow's file systems into a shared folder, under
names that no two attempts share, and only the files of successful attempts are listed.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
LONGEST_HEADER = 1 << 20
ID = "urn:page:"

RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload", T.BinaryType()), T.StructField("problem", T.StringType()),
    T.StructField("digest_checked", T.BooleanType()),
])


def record(page: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.  A page without ``payload`` is a revisit of ``refers_to``."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{ID}{page}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{ID}{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(head) + len(payload or b"")))]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return b"".join([packer.compress(lines.encode()), packer.compress(head), packer.compress(payload or b""), packer.compress(b"\r\n\r\n"), packer.flush()])


def _write(folder: str, size: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = pa.fs.FileSystem.from_uri(folder)
        out, left, names = None, 0, []
        try:
            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    if out is None or left <= 0:
                        if out is not None:
                            out.close()
                        names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                        out, left = files.open_output_stream(f"{place}/{names[-1]}", compression=None), size
                    data = record(*row, date)
                    out.write(data)
                    left -= len(data)
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], names=["path"])

    return run


def write_pages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least: int = 100, archive_bytes: int = 1 << 30, date: str = "2020-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page into archives of about ``archive_bytes`` in ``folder``, and return their paths (``path``).

    ``folder`` is a URI that all machines reach.  The payload is the page's text
    in UTF-8; null is an empty one.  Of pages with equal payloads of at
    least ``least`` bytes the one with the smallest id is stored whole and the
    others refer to it.  Ids are unique integers; rows with a null id are left out.  No pages, no archives.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.where("id is not null").withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    repeated = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("of"), "first")
    known = rows.join(repeated, (F.col("digest") == F.col("of")), "left")
    refers = F.when(F.col("first") != F.col("id"), F.col("first"))
    stored = known.select("id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "size", "digest", refers.alias("refers_to"))
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop)
    # The list of archives is kept, so that reading them never writes them again.
    return stored.mapInArrow(_write(folder, archive_bytes, date), "path string").checkpoint()


class Digest:
    """A payload digest as stated in a record, ``algorithm:value`` with the value in hex or base 32, and what the payload gives."""

    def __init__(self, stated: str):
        self.label, _, self.value = stated.rpartition(":")
        name = self.label.lower().replace("-", "")
        self.made = hashlib.new(name) if name in ("md5", "sha1", "sha256", "sha384", "sha512") else None

    def matches(self) -> bool | None:
        """None if the algorithm is unknown."""
        if self.made is None:
            return None
        digest = self.made.digest()
        return self.value.lower() == digest.hex() or self.value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


class Reader:
    """Reads a gzipped archive record by record from a binary stream, holding one record at a time."""

    def __init__(self, stream, with_payload: bool = True):
        self.stream, self.with_payload, self.rest = stream, with_payload, b""

    def _member(self) -> Iterator[bytes]:
        """Unpacked pieces of the next gzip member."""
        unpacker = zlib.decompressobj(31)
        data = self.rest or self.stream.read(CHUNK)
        while data:
            yield unpacker.decompress(data)
            if unpacker.eof:
                self.rest = unpacker.unused_data
                return
            data = self.stream.read(CHUNK)
        self.rest = b""
        raise EOFError("the record is cut off")

    def __iter__(self) -> Iterator[tuple]:
        while self.rest or (more := self.stream.read(CHUNK)):
            self.rest = self.rest or more
            fields: dict[str, str] = {}
            problem, payload, size, digest, checked, told = None, [], 0, hashlib.sha256(), False, None
            pieces, seen = self._member(), b""
            try:
                while b"\r\n\r\n" not in seen:
                    if len(seen) > LONGEST_HEADER:
                        raise ValueError("the record has no header")
                    seen += next(pieces)
                head, _, seen = seen.partition(b"\r\n\r\n")
                version, *lines = head.decode("utf-8", "replace").split("\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                if not version.startswith("WARC/"):
                    raise ValueError("not a WARC record")
                length = left = int(fields["content-length"])
                stated = Digest(fields.get("warc-payload-digest", ""))
                in_http, http = fields.get("content-type", "").startswith("application/http"), b""
                while True:
                    block, left = seen[:left], left - min(left, len(seen))
                    if in_http:
                        http += block
                        block = b""
                        if b"\r\n\r\n" in http:
                            http, _, block = http.partition(b"\r\n\r\n")
                            in_http = False
                    for d in (digest, stated.made):
                        if d is not None:
                            d.update(block)
                    size += len(block)
                    payload.append(block if self.with_payload else b"")
                    if not left:
                        break
                    seen = next(pieces, None)
                    if seen is None:
                        raise ValueError(f"the record has {length - left} bytes, not {length}")
                if fields.get("warc-type") == "revisit":
                    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                    size = int(length[1]) if length else size
                    told = stated.value if stated.label in ("sha256", "") else f"{stated.label}:{stated.value}"
                else:
                    told, checked = digest.hexdigest(), stated.matches() is not None
                    problem = "the payload does not match its digest" if stated.matches() is False else None
            except (ValueError, KeyError, StopIteration) as e:
                problem = str(e) or "the record has no header"
            except (EOFError, zlib.error) as e:
                problem = str(e)
                self._end()
            try:
                for _ in pieces:  # what is left of the record
                    pass
            except (EOFError, zlib.error) as e:
                problem = problem or str(e)
                self._end()
            bare = lambda name: fields[name].strip("<>") if name in fields else None
            yield (bare("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), bare("warc-refers-to"), size, told,
                   b"".join(payload) if self.with_payload else None, problem, checked)

    def _end(self) -> None:
        """What follows a damaged gzip member cannot be told from it, so reading ends here."""
        self.rest, self.stream = b"", io.BytesIO()


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in the column ``path``, in order within each.

    A task reads a file from its start, a chunk at a time, and checks each
    record's length and payload digest.  ``problem`` tells what is wrong with a
    record; reading goes on with the next one unless the compressed data is damaged or cut off.
    ``payload_digest`` is the SHA-256 of what was read, in hex.  ``digest_checked`` tells whether it was compared with
    the digest stated in the record, which can be MD5 or any SHA, in hex or base 32.  The
    payload of a revisit is not stored: its size and digest are those stated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string()), ("digest_checked", pa.bool_())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, place = pa.fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_stream(place, compression=None) as stream:
                    for row in Reader(stream, with_payload):
                        rows.append(row)
                        held += len(row[6] or b"") + 500
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return paths.select("path").mapInArrow(run, RECORD)
