"""Write web pages as WARC archives and turn whole-file gzip archives into seekable ones.

A crawler's archive is often one gzip stream, of which no single record can be read. The normaliser
inflates such a file once, writes every record as a gzip member of its own, and leaves an index beside
it with each record's place. Records whose payload another record already holds are rewritten as
revisits of it.

Files get a new name in each attempt of a task, and the names of finished files are kept in tables, so
a repeated or lost task leaves nothing half-written in use. A NULL page counts as an empty one. Equal
keys are allowed: the record that is kept is told apart by its place.

``normalise`` and ``read_archives`` also take the archives of other writers. Records that hold no HTTP
message, such as ``warcinfo``, keep their whole block as payload. A file that ends within a record
raises an error that names it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.session import new_output_dir

FILE_BYTES = 32 * 2**20
MAX_TASKS = 20_000
_LEVEL = 4
_URL = ":/?#[]@!$&'()*+,;=%~"
_FIELDS = ["key", "url", "type", "bytes", "digest", "refers_to", "payload"]


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(pairs: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs.items()).encode()


def format_record(record: dict, payload: bytes | None) -> bytes:
    """A response, or without payload a revisit of ``record["refers_to"]``.

    Either has the HTTP headers of the full payload.
    """
    block = b"HTTP/1.1 200 OK\r\n" + _headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": record["bytes"]}
    )
    named = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": f"<urn:page:{record['key']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["url"],
        "WARC-Payload-Digest": f"sha1:{record['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if payload is None:
        named["WARC-Refers-To"] = f"<urn:page:{record['refers_to']}>"
        named["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block += b"\r\n" + (payload or b"")
    named["Content-Length"] = len(block)
    return b"WARC/1.1\r\n" + _headers(named) + b"\r\n" + block + b"\r\n\r\n"


def _parse_headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple[dict, bytes]:
    """Headers of a record, in ``format_record``'s terms, and the payload that it holds.

    What a record does not state is None.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    named = _parse_headers(head)
    payload, size = block[: int(named["content-length"])], None
    if named.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _parse_headers(http).get("content-length")

    def stated(name: str, before: str = "", after: str = "") -> str | None:
        return named[name].removeprefix(before).removesuffix(after) if name in named else None

    return {
        "key": stated("warc-record-id", "<urn:page:", ">"),
        "type": named.get("warc-type"),
        "url": stated("warc-target-uri"),
        "date": stated("warc-date"),
        "digest": stated("warc-payload-digest", "sha1:"),
        "bytes": int(size) if size and size.isdecimal() else None,
        "refers_to": stated("warc-refers-to", "<urn:page:", ">"),
    }, payload


class _ArchiveWriter:
    """Writes records into files of about ``FILE_BYTES`` each, one gzip stream to a file."""

    def __init__(self, folder: str):
        self._folder, self._file = folder, None

    def add(self, data: bytes) -> tuple[str, int]:
        """The file that got the record, and its place in the inflated stream."""
        if self._file is None:
            self.path, self._size = f"{self._folder}/{uuid.uuid4().hex}.warc.gz", 0
            store, path = _at(self.path)
            store.create_dir(path.rpartition("/")[0])
            self._file = store.open_output_stream(path, compression=None)
            self._stream = gzip.GzipFile(fileobj=self._file, mode="wb", compresslevel=_LEVEL)
        place = self.path, self._size
        self._stream.write(data)
        self._size += len(data)
        if self._size >= FILE_BYTES:
            self.close()
        return place

    def close(self) -> None:
        if self._file is not None:
            self._stream.close()
            self._file.close()
            self._file = None


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``key``, ``url`` and ``html`` of all rows; returns where each record went."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = _ArchiveWriter(folder)
        for batch in batches:
            rows = []
            for key, url, html in zip(batch["key"], batch["url"], batch["html"]):
                payload = html.encode()
                record = {"key": key, "date": date, "url": quote(url, safe=_URL), "bytes": len(payload)}
                record["digest"] = payload_digest(payload)
                place = writer.add(format_record(record, payload))
                rows.append((*place, key, record["digest"], len(payload)))
            yield pd.DataFrame(rows, columns=["file", "place", "key", "digest", "bytes"])
        writer.close()

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("key", "url", "html")]
    return pages.select(*text).mapInPandas(
        run, "file string, place bigint, key string, digest string, bytes bigint"
    )


def find_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One row per file with the places of its records that repeat a payload, and what they repeat.

    Of equal payloads of at least ``min_bytes``, the record with the greatest key is kept.
    """
    this = F.struct(F.expr("try_cast(key AS BIGINT)").alias("number"), "file", "place", "key")
    kept = (
        records.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max(this).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
    )
    repeats = (F.col("kept.file") != F.col("file")) | (F.col("kept.place") != F.col("place"))
    revisit = F.when(repeats, F.struct("place", F.col("kept.key").alias("refers_to")))
    return records.join(kept, "digest", "left").groupBy("file").agg(F.collect_list(revisit).alias("revisits"))


def _records(stream, name: str) -> Iterator[tuple[int, bytes]]:
    """Place and bytes of each record of an inflated archive."""
    place = 0
    try:
        while head := stream.readline():
            while not head.endswith(b"\r\n\r\n"):
                line = stream.readline()
                if not line:
                    raise EOFError
                head += line
            size = int(_parse_headers(head[:-4])["content-length"])
            data = head + stream.read(size + 4)
            if len(data) < len(head) + size:
                raise EOFError
            yield place, data
            place += len(data)
    except EOFError:
        raise ValueError(f"{name} ends within the record at byte {place} of its inflated stream") from None


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``file`` with a gzip member per record and a sidecar index; returns both names.

    ``revisits``, if there, tells as in ``find_revisits`` which records to replace.
    """
    if "revisits" not in files.columns:
        none = F.expr("CAST(array() AS ARRAY<STRUCT<place: BIGINT, refers_to: STRING>>)")
        files = files.select("file", none.alias("revisits"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, revisits in zip(batch["file"], batch["revisits"]):
                refers_to = {r["place"]: r["refers_to"] for r in revisits}
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                source, source_path = _at(file)
                store, path = _at(target)
                store.create_dir(path.rpartition("/")[0])
                offset, index = 0, []
                with source.open_input_stream(source_path, compression=None) as packed, store.open_output_stream(
                    path, compression=None
                ) as out:
                    for place, data in _records(gzip.GzipFile(fileobj=packed), file):
                        if place in refers_to:
                            data = format_record({**parse_record(data)[0], "refers_to": refers_to[place]}, None)
                        member = gzip.compress(data, _LEVEL)
                        out.write(member)
                        index.append((offset, len(member)))
                        offset += len(member)
                with store.open_output_stream(f"{path}.idx", compression=None) as out:
                    out.write("".join(f"{a} {n}\n" for a, n in index).encode())
                yield pd.DataFrame({"file": [target], "index": [f"{target}.idx"]})

    return files.mapInPandas(run, "file string, index string")


def read_archives(files: DataFrame) -> DataFrame:
    """A row per record, each read by its place in the index.

    A payload that is there is measured anew; a revisit states size and digest of the one it repeats.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, index in zip(batch["file"], batch["index"]):
                store, path = _at(file)
                with store.open_input_stream(_at(index)[1], compression=None) as lines:
                    places = [tuple(map(int, line.split())) for line in lines.read().splitlines()]
                with store.open_input_file(path) as archive:
                    for start in range(0, len(places), 1000):
                        rows = []
                        for offset, size in places[start : start + 1000]:
                            archive.seek(offset)
                            record, payload = parse_record(gzip.decompress(archive.read(size)))
                            if record["type"] == "response":
                                record |= {"bytes": len(payload), "digest": payload_digest(payload)}
                            rows.append(record | {"payload": payload})
                        yield pd.DataFrame(rows, columns=_FIELDS).astype({"bytes": "Int64"})

    return files.mapInPandas(
        run,
        "key string, url string, type string, bytes bigint, digest string, refers_to string, payload binary",
    )


def _one_per_task(files: DataFrame) -> DataFrame:
    """Spread a saved table of file names, which is small itself, so that the files are worked on in parallel."""
    return files.repartitionByRange(max(1, min(files.count(), MAX_TASKS)), "file")


def archive_pages(
    pages: DataFrame, date: str, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0
) -> DataFrame:
    """Archive pages in the shared folder, normalise the archives and return their files and indexes."""
    spark, folder = pages.sparkSession, new_output_dir(pages.sparkSession, "warc")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    records = save(write_archives(named, f"{folder}/streams", date), "records")
    revisits = save(find_revisits(records, min_bytes), "revisits")
    return _one_per_task(save(normalise(_one_per_task(revisits), f"{folder}/archives"), "files"))
