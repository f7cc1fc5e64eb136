"""Web archives with an index that is written first and read by byte ranges.

Each task writes its pages as compressed WARC records to files of its own and
returns one index row per record: file, offset, length, URL and payload digest.
The stored index makes the records valid, so what a failed attempt left behind is
never read. To read records, index rows are sorted by file and offset, and
neighbours are fetched in one request.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

#: Shorter payloads are always stored in full; a reference would save nothing.
LEAST_SHARED_BYTES = 100
#: Size at which a task starts its next file.
FILE_BYTES = 1 << 30
#: Records at most this far apart are read in one request of at most that size.
GAP_BYTES, REQUEST_BYTES = 1 << 16, 8 << 20
#: Archive bytes that one reading task is meant to fetch.
TASK_BYTES = 8 << 20

INDEX = ("page_id string, record_type string, refers_to string, url string, digest string, "
         "path string, offset long, length long")
RECORDS = ("page_id string, record_type string, refers_to string, url string, "
           "payload binary, payload_bytes long, payload_digest string")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _urn(page_id: str) -> str:
    return f"<urn:page:{page_id}>"


def _record_id(page_id: str | None, digest: str) -> str:
    """Id of the record that holds a page, which revisits can name."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _ids_as(kind: str, df: DataFrame) -> DataFrame:
    """Cast the page ids. They pass through pandas as text, since it would round large
    numbers that stand beside a null."""
    return df.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def make_record(page_id: str | None, url: str | None, payload: bytes, digest: str,
                refers_to: str | None, date: str) -> bytes:
    """One compressed record; a revisit leaves its payload out."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", date),
              ("WARC-Record-ID", _record_id(page_id, digest)),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Payload-Bytes", len(payload)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if page_id is not None:
        fields.append(("WARC-Page-ID", _urn(page_id)))
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        fields.append(("WARC-Target-URI", safe))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to, digest)), ("WARC-Refers-To-Page-ID", _urn(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of one compressed record, the payload checked by length and digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    number = {k: v[10:-1] for k, v in fields.items() if v.startswith("<urn:page:")}
    out = {"page_id": number.get("WARC-Page-ID"), "record_type": fields["WARC-Type"],
           "refers_to": number.get("WARC-Refers-To-Page-ID"), "url": fields.get("WARC-Target-URI"),
           "payload": None, "payload_bytes": int(fields["WARC-Payload-Bytes"]),
           "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    if fields["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        found = hashlib.sha256(payload).hexdigest()
        if (len(payload), found) != (out["payload_bytes"], out["payload_digest"]):
            raise ValueError(f"damaged record of page {out['page_id']}")
        out["payload"] = payload
    return out


def _first_copies(pages: DataFrame) -> DataFrame:
    """Pages whose payload an earlier page has too: page, digest and that page."""
    digests = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (digests.join(firsts.where("n > 1").drop("n"), "digest")
            .where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to ``folder`` and return the stored index.

    ``folder`` is a URI or path that all workers share and pyarrow can open. Of pages
    with equal payloads of at least ``LEAST_SHARED_BYTES`` the one with the smallest
    id is a response and the others revisit it. A null payload is empty, a null URL
    leaves the field out, and a page without an id revisits the smallest known id if
    there is one. Repeated rows each get a record; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    links = _first_copies(rows).select(F.col("page_id").alias("copy_id"), F.col("digest").alias("same"),
                                       "refers_to")
    linked = rows.join(links, F.col("page_id").eqNullSafe(F.col("copy_id"))
                       & (F.col("digest") == F.col("same")), "left").drop("copy_id", "same")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.itertuples(index=False):
                    if out is None or offset > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                    number, first = (None if pd.isna(v) else v for v in (row.page_id, row.refers_to))
                    record = make_record(number, row.url, row.payload, row.digest, first, date)
                    out.write(record)
                    index.append((number, "response" if first is None else "revisit", first, row.url,
                                  row.digest, f"{folder}/{name}", offset, len(record)))
                    offset += len(record)
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return stored(_ids_as("long", _ids_as("string", linked).mapInPandas(written, INDEX)), "archive_index")


def _requests(rows: pd.DataFrame) -> Iterator[list]:
    """Neighbouring index rows that are read together."""
    group: list = []
    for row in rows.itertuples(index=False):
        if group and (row.path != group[-1].path
                      or row.offset - group[-1].offset - group[-1].length > GAP_BYTES
                      or row.offset + row.length - group[0].offset > REQUEST_BYTES):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, in full or a selection of its rows.

    Returns page id, type, ``refers_to``, URL, payload (null for a revisit), and
    length and digest of the full payload. A damaged record stops the job.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in _requests(batch):
                store, path = fs.FileSystem.from_uri(group[0].path)
                start = group[0].offset
                with store.open_input_file(path) as archive:
                    data = archive.read_at(group[-1].offset + group[-1].length - start, start)
                found = [parse_record(data[r.offset - start:r.offset - start + r.length]) for r in group]
                yield pd.DataFrame(found)

    return _ids_as("long", index.select("path", "offset", "length")
            .repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
            .mapInPandas(read, RECORDS))
