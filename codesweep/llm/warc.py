"""Deterministic WARC archives from page tables, and a reader for them.

Pages are range-sorted by id.  Each task writes gzip-compressed records, one
member each, and starts a new file once the current one reaches the wanted
compressed size.  Headers, record ids and digests depend on the input alone.
Equal payloads are stored once; the other pages get revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesweep.llm import storage

RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "temporary string, name string, n_records long, n_bytes long, sha256 string"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, url string, payload binary")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One compressed record.  A revisit keeps the HTTP header and leaves out the payload."""
    digest = hashlib.sha1(payload).digest()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if revisit else http + payload
    lines = [("WARC-Type", REVISIT if revisit else RESPONSE),
             ("WARC-Record-ID", _record_id(page_id, digest.hex())), ("WARC-Date", date),
             ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
             ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
             ("Content-Type", "application/http; msgtype=response"),
             ("Content-Length", str(len(block)))]
    if url:
        lines.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if page_id is not None:
        lines.append(("X-Page-ID", str(page_id)))
    if revisit:
        lines += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest.hex()))]
        if refers_to is not None:
            lines.append(("X-Refers-To-Page-ID", str(refers_to)))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return gzip.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   max_file_bytes: int = 256 << 20, min_shared_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``min_shared_bytes`` the one with
    the largest id holds the payload.  If that id itself repeats, its first row
    does.  A null page is an empty payload; null ids come first.  An empty
    table gives no files.
    """
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    source = source.withColumn("digest", F.sha1("html"))
    long = source.where(F.octet_length("html") >= min_shared_bytes).select("page_id", "digest")
    shared = (long.groupBy("digest").agg(F.max("page_id").alias("holder"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1"))
    links = (long.join(shared, "digest").select("page_id", "digest", "holder").distinct()
             .select("page_id", "digest", F.lit(0).alias("kind"), F.lit(None).alias("url"),
                     F.lit(None).alias("html"), "holder"))
    rows = source.select("page_id", "digest", F.lit(1).alias("kind"), "url", "html",
                         F.lit(None).cast("long").alias("holder"))
    # Links travel to their pages through the one sort that orders the archive.
    ordered = (rows.unionByName(links).repartitionByRange("page_id", "digest")
               .sortWithinPartitions("page_id", "digest", "kind", "url")
               .select(F.col("page_id").cast("string"), "digest", "kind", "url", "html",
                       F.col("holder").cast("string")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, out, count, check = TaskContext.get().partitionId(), 0, None, 0, None
        key, holder, first = None, None, True

        def closed() -> pd.DataFrame:
            out.close()
            return pd.DataFrame([[out.temporary, out.name, count, out.size, check.hexdigest()]],
                                columns=[c.split()[0] for c in WRITTEN.split(", ")])

        for batch in batches:
            for page, digest, kind, url, html, target in batch.itertuples(index=False):
                page = None if pd.isna(page) else int(page)
                if kind == 0:
                    key, first = (page, digest), True
                    holder = None if pd.isna(target) else int(target)
                    continue
                linked = key == (page, digest)
                revisit = linked and not (first and page == holder)
                first = first and not linked
                if out is None:
                    out = storage.OutputFile(folder, f"pages-{part:06d}-{number:04d}.warc.gz")
                    count, check = 0, hashlib.sha256()
                data = record(page, None if pd.isna(url) else url,
                              html.encode("utf-8", "surrogatepass"), holder, revisit, date)
                out.write(data)
                check.update(data)
                count += 1
                if out.size >= max_file_bytes:
                    yield closed()
                    out, number = None, number + 1
        if out:
            yield closed()

    return storage.commit(ordered.mapInPandas(write, WRITTEN), folder)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive."""
    with gzip.GzipFile(fileobj=stream) as plain:
        while line := plain.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := plain.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
                headers[name] = value.strip()
            yield headers, plain.read(int(headers["Content-Length"]))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record; ``payload`` is null for revisits."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["name"]:
                rows = []
                with storage.open_input(folder, name) as stream:
                    for head, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length:")[2])
                        digest = base64.b32decode(head["WARC-Payload-Digest"].partition(":")[2]).hex()
                        revisit = head["WARC-Type"] == REVISIT
                        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: payload differs from its digest")
                        page, target = head.get("X-Page-ID"), head.get("X-Refers-To-Page-ID")
                        rows.append((page and int(page), size, digest, head["WARC-Type"],
                                     target and int(target), head.get("WARC-Target-URI"),
                                     None if revisit else payload))
                        if len(rows) >= 500:
                            yield table(rows)
                            rows = []
                yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return storage.spread(manifest.select("name")).mapInPandas(read, RECORD)
