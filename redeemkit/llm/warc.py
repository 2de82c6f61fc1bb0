"""Web archives that store each payload once.

Pages become WARC records.  Headers alone are shuffled by payload digest:
the first record with a digest keeps its payload, and every other one is
written as a revisit that refers to it.  Reading joins revisits to their
originals again.

Archives are written and read by Spark's text files, so they reach any
storage that the cluster has.  Each file is a gzipped series of WARC 1.1
records.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.sources import storage

VERSION = "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
#: Records with one digest are dealt to this many groups, so that a payload of very many pages is not one task's work.
SALTS = 64
_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    code = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits hold as many bits as four of base 32.
    parts = [F.lpad(F.conv(F.substring(code, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _HEX, _BASE32)


def revisits(headers: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each record whose payload an earlier record has.

    ``headers`` has ``page_id`` and ``digest``.  The smallest ``page_id`` of a
    digest is the original; a null id comes last and is never one unless all are
    null.  Rows that repeat the original's id and payload are originals as well.
    """
    salted = headers.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
    firsts = salted.groupBy("digest", "salt").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    originals = (firsts.groupBy("digest").agg(F.min("first").alias("refers_to"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
                 .where((F.col("n") > 1) & F.col("refers_to").isNotNull()).select("digest", "refers_to", F.explode("salts").alias("salt")))
    return (salted.join(originals, ["digest", "salt"]).where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select("page_id", "digest", "refers_to").distinct())


def _uri(url: Column) -> Column:
    """``url`` without control characters and spaces, which would break or forge header lines."""
    return F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")


def _header(name: str, value: Column) -> Column:
    """A header line; an empty text where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, repeated: DataFrame, date: str) -> DataFrame:
    """The text of one WARC record per page; those in ``repeated`` are revisits without their payload."""
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", body.alias("body"), digest(body).alias("digest"))
    other = repeated.select(F.col("page_id").alias("other_id"), F.col("digest").alias("other_digest"), "refers_to")
    rows = rows.join(other, F.col("page_id").eqNullSafe(F.col("other_id")) & (F.col("digest") == F.col("other_digest")), "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("body")))
    identity = lambda page: F.concat(F.lit(f"<{ID_PREFIX}"), page.cast("string"), F.lit(">"))
    head = F.concat(
        F.lit(VERSION), _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(identity(F.col("page_id")), F.lit(f"<{ID_PREFIX}>"))), _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", _uri(F.col("url"))), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(again, PROFILE)), _header("WARC-Refers-To", identity(F.col("refers_to"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")))
    # Each record ends in two line breaks; Spark adds the last character.
    return rows.select(F.concat(head, F.lit("\r\n"), block, F.lit("\r\n\r")).alias("value"))


def write(pages: DataFrame, path: str, date: str | None = None) -> str:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``path``, each distinct payload once.

    A null ``html`` is an empty payload; a null ``url`` has no header.  Records
    keep their order within a file but not between files.  ``pages`` is read
    twice, first for its digests only.
    """
    run = storage.new_run_dir(pages.sparkSession, "warc")
    # Stored, so that its size is known when it is joined: a short list then travels to the pages.
    headers = pages.select("page_id", digest(F.coalesce(F.col("html"), F.lit(""))).alias("digest"))
    repeated = storage.staged(revisits(headers), run, "revisits")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records(pages, repeated, date).write.mode("errorifexists").text(path, compression="gzip", lineSep="\n")
    return path


def _fields(head: bytes) -> dict[bytes, bytes]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields[b"content-length"])].partition(b"\r\n\r\n")
    text = lambda name: fields[name].decode() if name in fields else None
    known = int(_fields(http).get(b"content-length", len(payload)))
    identity = lambda name: (text(name) or "").removeprefix(f"<{ID_PREFIX}").removesuffix(">") or None
    kind = text(b"warc-type")
    return (identity(b"warc-record-id"), text(b"warc-target-uri"), kind, text(b"warc-payload-digest").removeprefix("sha1:"), known,
            identity(b"warc-refers-to"), None if kind == "revisit" else payload)


_SCHEMA = {"page_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "digest": pa.string(), "payload_bytes": pa.int64(),
           "refers_to": pa.string(), "payload": pa.binary()}


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    Columns are ``page_id``, ``url``, ``record_type``, ``digest``,
    ``payload_bytes`` (of the full payload), ``refers_to`` and ``payload``, null
    for revisits.  A compressed file is read by one task, record by record.
    """
    def parse(batches):
        # A payload may itself hold the line that opens a record; lengths tell where the record really ends.
        open_record, missing = None, 0
        for batch in batches:
            rows = []
            for chunk in batch.column("value").to_pylist():
                if open_record is None:
                    if not chunk:
                        continue
                    head, found, block = chunk.partition(b"\r\n\r\n")
                    open_record, missing = [chunk], int(_fields(head)[b"content-length"]) - len(block)
                else:
                    open_record += [VERSION.encode(), chunk]
                    missing -= len(VERSION) + len(chunk)
                if missing <= 0:
                    rows.append(_parsed(b"".join(open_record)))
                    open_record = None
            columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _SCHEMA.values())], list(_SCHEMA))

    chunks = spark.read.text(path, lineSep=VERSION).select(F.col("value").cast("binary"))
    return chunks.mapInArrow(parse, "page_id string, url string, record_type string, digest string, payload_bytes long, "
                                    "refers_to string, payload binary")


def restored(archive: DataFrame) -> DataFrame:
    """The records of :func:`read` with every payload; revisits take that of their original."""
    whole = archive.where(F.col("payload").isNotNull()).select("digest", F.col("payload").alias("original"))
    needed = archive.where(F.col("payload").isNull()).select("digest").distinct()
    known = whole.join(needed, "digest", "left_semi").dropDuplicates(["digest"])
    return (archive.join(known, "digest", "left").withColumn("payload", F.coalesce("payload", "original")).select(archive.columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, each payload once, and return what the records say."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = write(pages, f"{storage.new_run_dir(spark, 'page_archives')}/archives")
    kind = pages.schema["page_id"].dataType
    return read(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
