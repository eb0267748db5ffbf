"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

The reader checks every record. Where a check fails it looks for the next gzip member or version line that
starts a sound record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored
from cohortlake.session import work_dir

ARCHIVE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 18
#: What the first read of a gzip member asks for; most pages fit.
MEMBER_BYTES = 1 << 12
#: What is fetched of an archive at a time.
BLOCK_BYTES = 4 << 20
MAX_HEADER_BYTES = 1 << 16
#: Tasks that read archives; each takes several where there are more.
MAX_TASKS = 10_000
GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCAN_SCHEMA = (
    "archive string, position long, length long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record; a revisit, which names the page it equals, carries no payload."""
    def urn(value: int | None) -> str:
        return f"<urn:page:{'' if value is None else value}>"

    block = HTTP_HEADER + payload if refers_to is None else b""
    lines = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": urn(page_id),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Payload-Length": str(size),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        lines |= {"WARC-Refers-To": urn(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write(folder: str):
    """Write a task's rows as archives of gzip members; tell their paths once they are complete."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out, done, size, records = None, [], 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                page_id, url, payload, digest, length, refers_to = row
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size, records = store.open_output_stream(f"{path}/{name}", compression=None), 0, 0
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                record = page_record(page_id, url, payload or b"", digest, length, refers_to)
                size += out.write(member := pack.compress(record) + pack.flush()) or len(member)
                records += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((f"{folder}/{name}", records))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["archive", "records"]
        )

    return run


def write_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) as archives in the shared folder; return (archive, records).

    Of pages with equal payloads of at least 1000 bytes, the one with the largest page_id is written whole and
    the others refer to it. Null html is an empty payload. Only archives that a task finished are
    returned, so a task that ran twice adds nothing.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size")
    )
    originals = rows.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    ).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    records = rows.join(originals, "digest", "left").withColumn("refers_to", refers_to).select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "digest", "size", "refers_to"
    )
    folder = work_dir(spark, "archives")
    return stored(spark, records.mapInArrow(_write(folder), "archive string, records long"), "archives")


@dataclass
class Record:
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


class Damaged(Exception):
    """Why the bytes at a position are no sound record."""


ReadAt = Callable[[int, int], bytes]


def read_ahead(fetch: ReadAt, size: int) -> ReadAt:
    """Reads of a file from front to back, served from one block of it, so that small records cost no request each."""
    begin, block = 0, b""

    def read_at(position: int, n: int) -> bytes:
        nonlocal begin, block
        n = max(0, min(n, size - position))
        if position < begin or position + n > begin + len(block):
            begin, block = position, fetch(position, min(max(n, BLOCK_BYTES), size - position)) if n else b""
        return block[position - begin : position - begin + n]

    return read_at


def _parse(record: bytes, end: int) -> Record:
    """Check a whole record: its header, the length of its block and the digest of its payload."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not VERSION.match(head + b"\r\n") or not gap:
        raise Damaged("no version line")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in pairs}
    length = headers.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        raise Damaged("wrong length")
    payload = rest[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha1" and headers.get("warc-type") != "revisit":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise Damaged("wrong digest")
    return Record(end, headers, payload)


def read_record(read_at: ReadAt, position: int) -> Record | None:
    """The plain record at a position, None at the end; raise Damaged if there is no sound one."""
    data = read_at(position, READ_BYTES)
    if not data:
        return None
    if not VERSION.match(data):
        raise Damaged("no version line")
    head = data[:MAX_HEADER_BYTES].partition(b"\r\n\r\n")[0]
    length = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)[ \t]*(\r\n|$)", head)
    if not length:
        raise Damaged("wrong length")
    size = len(head) + 4 + int(length[1]) + 4
    return _parse(data[:size] if size <= len(data) else read_at(position, size), position + size)


class Member:
    """The content of a gzip member, unpacked as it is read from front to back.

    ``problem`` says why the content ends early, if it does.
    """

    def __init__(self, read_at: ReadAt, position: int) -> None:
        self.read_packed, self.taken, self.step = read_at, position, MEMBER_BYTES
        self.unpack, self.waiting, self.problem = zlib.decompressobj(31), b"", None
        self.content, self.begin = bytearray(), 0

    def read_at(self, position: int, n: int) -> bytes:
        """Up to ``n`` bytes; what lies before the position is forgotten."""
        while self.begin + len(self.content) < position + n and not self.unpack.eof and not self.problem:
            self._unpack_more()
            gone = min(max(position - self.begin, 0), len(self.content))
            del self.content[:gone]
            self.begin += gone
        offset = position - self.begin
        return bytes(self.content[offset : offset + n])

    def _unpack_more(self) -> None:
        if not self.waiting:
            self.waiting = self.read_packed(self.taken, self.step)
            self.taken += len(self.waiting)
            self.step = min(2 * self.step, READ_BYTES)
            if not self.waiting:
                self.problem = "cut off"
                return
        before = self.unpack.copy()
        try:
            self.content += self.unpack.decompress(self.waiting, READ_BYTES)
            self.waiting = self.unpack.unconsumed_tail
        except zlib.error:
            self.problem = "damaged member"
            try:  # what comes before the damage is sound
                for value in self.waiting:
                    self.content += before.decompress(bytes([value]))
            except zlib.error:
                return

    @property
    def end(self) -> int:
        """Where in the archive the bytes unpacked so far end."""
        return self.taken - len(self.waiting) - len(self.unpack.unused_data)


Found = tuple[int, int, str | None, Record | None]


def read_member(read_at: ReadAt, position: int) -> Iterator[Found]:
    """The records and gaps in a gzip member, each with the packed bytes that were read for it.

    Each appears only when the next one is there or the member's checksum was right. Raise Damaged where unpacking
    fails, and for members without a record.
    """
    member, held, sound = Member(read_at, position), None, False
    for _, _, problem, record in salvage(member.read_at):
        if held:
            yield held
            position += held[1]
        held, sound = (position, member.end - position, problem, record), sound or record is not None
    if member.problem or not sound:
        raise Damaged(member.problem or "no version line")
    yield position, member.end - position, *held[2:]


def next_start(read_at: ReadAt, position: int, packed: bool) -> int | None:
    """The next position that looks like a version line or, if there may be any, like a gzip member."""
    overlap = 16
    while data := read_at(position, READ_BYTES):
        plain = VERSION.search(data)
        found = [x for x in (data.find(GZIP) if packed else -1, plain.start() if plain else -1) if x >= 0]
        if found:
            return position + min(found)
        if len(data) <= overlap:
            return None
        position += len(data) - overlap
    return None


def salvage(read_at: ReadAt, size: int | None = None) -> Iterator[Found]:
    """(position, length, problem, record) of all sound records, and of the gaps between them.

    Records and gaps together cover the archive, whether it holds plain records, a gzip member for each or one
    for all. Memory holds one record at a time. Without a size, the content of a member is read to its end.
    """
    position, lost, problem = 0, None, None
    while size is None or position < size:
        try:
            if size is not None and read_at(position, len(GZIP)) == GZIP:
                for found in read_member(read_at, position):
                    if lost is not None:
                        yield lost, position - lost, problem, None
                        lost = None
                    yield found
                    position = found[0] + found[1]
                continue
            record = read_record(read_at, position)
        except Damaged as reason:
            if lost is None:
                lost, problem = position, str(reason)
            start = next_start(read_at, position + 1, packed=size is not None)
            if start is None:
                break
            position = start
            continue
        if record is None:
            break
        if lost is not None:
            yield lost, position - lost, problem, None
            lost = None
        yield position, record.end - position, None, record
        position = record.end
    if lost is not None:
        yield lost, (position if size is None else size) - lost, problem, None


def _scan(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        rows, held = [], 0
        for archive in (a for batch in batches for a in batch.column(0).to_pylist()):
            store, path = open_store(archive)
            with store.open_input_file(path) as source:
                size = source.size()
                for position, length, problem, record in salvage(read_ahead(lambda at, n: source.read_at(n, at), size), size):
                    h = record.headers if record else {}
                    payload = record.payload if record else None
                    revisit = h.get("warc-type") == "revisit"
                    digest = hashlib.sha1(payload).hexdigest() if record and not revisit else None
                    if revisit and h.get("warc-payload-digest", "").startswith("sha1:"):
                        digest = base64.b32decode(h["warc-payload-digest"][5:]).hex()
                    told = h.get("warc-payload-length", "")
                    n = (int(told) if told.isdecimal() else None) if revisit else len(payload) if record else None
                    rows.append((
                        archive, position, length, problem, h.get("warc-type"), h.get("warc-record-id"),
                        h.get("warc-target-uri"), h.get("warc-refers-to"), n, digest, payload if with_payload else None,
                    ))
                    held += len(payload or b"") if with_payload else 1000
                    if held > 4 << 20:
                        yield packed()
                        rows, held = [], 0
        if rows:
            yield packed()

    text, number = pa.string(), pa.int64()
    kinds = [text, number, number, text, text, text, text, text, number, text, pa.binary()]
    schema = pa.schema(list(zip([c.split()[0] for c in SCAN_SCHEMA.split(", ")], kinds)))
    return run


def scan_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of the archives named in the column ``archive``, each read whole by one task.

    Gaps have a ``problem`` and no record fields. Archives may mix gzip members and plain records. An
    empty archive gives no rows.
    """
    paths = archives.select("archive").dropna()
    tasks = max(1, min(paths.count(), MAX_TASKS))
    return paths.repartition(tasks).mapInArrow(_scan(with_payload), SCAN_SCHEMA)
