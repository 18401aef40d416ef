"""Web pages as WARC archives, and indexed reads from them.

Spark's text writer lays the records down, so archives can go to any storage
Spark writes to and a lost task leaves no half file. Reading starts from an
index of every record's place; wanted records are then fetched in file order,
with neighbouring ones in a single read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import bit_table, by_filter, filter_bits, slot_of, stored
from salesmart.sources.tables import fresh_location

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BLOCK = 1 << 20
INDEX = "file string, offset long, length long, page_id long, record_type string, url string, payload_digest string, payload_bytes long, refers_to long"
FIELDS = INDEX.replace(" string", "").replace(" long", "").split(", ")


def sha1_base32(content: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> str:
    """Write one record per page to a new folder of archives and return its path.

    Of pages with equal content of at least `least_bytes` bytes, the one with
    the largest id is a response and the others are revisits that refer to it.
    Only repeated pages are shuffled. A null page has empty content, a null URL
    is named by the page id, and ids should be unique and not null. Other
    columns are ignored.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    size = F.octet_length("html").cast("long")
    digests = stored(rows.select("id", sha1_base32(F.col("html")).alias("digest"), size.alias("bytes")), "page-digests")
    groups = digests.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n"))
    groups = stored(groups.where("n > 1").select("digest", "kept"), "repeated-pages")
    revisits = stored(digests.join(groups, "digest").where("id <> kept").select("id", "kept"), "revisits")

    slot = slot_of(F.xxhash64("id"), filter_bits(revisits.count()))
    table = bit_table(revisits.select(slot.alias("slot")))
    named = by_filter(rows, table, slot).join(revisits, "id", "left")
    named = named.unionByName(by_filter(rows, table, slot, keep=False), allowMissingColumns=True)

    def uri(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))

    again = F.col("kept").isNotNull()
    body = F.when(again, HTTP).otherwise(F.concat(F.lit(HTTP), F.col("html")))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.concat(F.lit("urn:page:"), F.col("id").cast("string")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.col("html"))),
        F.concat(F.lit("Payload-Length: "), size.cast("string")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("kept")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    path = fresh_location(pages.sparkSession, "archives")
    named.select(F.concat(head, F.lit(END), body)).write.option("lineSep", END).text(path)
    return path


def open_file(path: str) -> pa.NativeFile:
    """Open a file on any storage Arrow knows, by the path Spark gives for it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    system, inner = pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return system.open_input_file(inner)


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hop from header to header through whole archives, one block in memory at a time."""
    for path in (p for b in batches for p in b.column(0).to_pylist()):
        with open_file(path) as file:
            size, offset, start, block, rows = file.size(), 0, 0, b"", []
            while offset < size:
                end = block.find(END.encode(), offset - start) if offset < start + len(block) else -1
                if end < 0:
                    more = BLOCK if start != offset or not block else 2 * len(block)
                    start, block = offset, file.read_at(more, offset)
                    continue
                f = fields(block[offset - start : end])
                length = end + start - offset + len(END) + int(f["Content-Length"])
                page = int(f["WARC-Record-ID"].strip("<>").rsplit(":", 1)[1])
                other = f.get("WARC-Refers-To")
                refers = int(other.strip("<>").rsplit(":", 1)[1]) if other else None
                digest = f["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((path, offset, length, page, f["WARC-Type"], f["WARC-Target-URI"], digest, int(f["Payload-Length"]), refers))
                offset += length + len(END)
                if len(rows) == 10_000 or offset >= size:
                    yield records(rows, INDEX)
                    rows = []


def records(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")), strict=True)
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], names=list(names))


def index(spark: SparkSession, archives: str) -> DataFrame:
    """Where each record lies (file, offset, length) and what it is, stored as a table."""
    files = spark.read.format("binaryFile").load(archives).select("path", F.col("length").alias("bytes")).where("bytes > 0")
    return stored(files.select("path").repartition("path").mapInArrow(_scan, INDEX), "archive-index")


def _fetch(batches: Iterator[pa.RecordBatch], gap: int, most: int) -> Iterator[pa.RecordBatch]:
    """Read sorted records, joining those less than `gap` bytes apart into reads of up to `most` bytes."""
    for batch in batches:
        rows, i = batch.to_pylist(), 0
        while i < len(rows):
            first, j = rows[i], i + 1
            end = first["offset"] + first["length"]
            while j < len(rows) and rows[j]["file"] == first["file"] and rows[j]["offset"] - end <= gap:
                if rows[j]["offset"] + rows[j]["length"] - first["offset"] > most:
                    break
                end, j = rows[j]["offset"] + rows[j]["length"], j + 1
            with open_file(first["file"]) as file:
                block = file.read_at(end - first["offset"], first["offset"])
            found = []
            for r in rows[i:j]:
                at = r["offset"] - first["offset"]
                body = block[at : at + r["length"]].split(END.encode(), 2)[2]
                found.append((*(r[f] for f in FIELDS), body if r["record_type"] == "response" else None))
            yield records(found, f"{INDEX}, payload binary")
            i = j


def read(wanted: DataFrame, gap: int = 1 << 16, most: int = 8 << 20) -> DataFrame:
    """The records that `wanted` (rows of an index) points at, with their payload; null for revisits."""
    in_order = wanted.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").select(*FIELDS)
    return in_order.mapInArrow(partial(_fetch, gap=gap, most=most), f"{INDEX}, payload binary")
