"""Web captures as WARC archives: writing pages and reading captures back.

Each capture is a request, a response and a metadata record. The last two name
the response in ``WARC-Concurrent-To``, and reading joins the three to one
nested row. Large payloads that repeat are stored once: the capture with the
largest id holds the payload, the others are ``revisit`` records without one.

Archives are gzip-compressed text written and read by Spark itself, so they
can live in any storage that Spark reaches. One task reads one file, record by
record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.sinks import written
from civicspark.storage import fresh_dir
from civicspark.tables import read_table

_VERSION = "WARC/1.1\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(capture.cast("string"), F.lit("")), F.lit(f":{kind}>"))


def capture_of(record_id: Column) -> Column:
    """The capture id inside a record id that ``write_captures`` made, as text."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:capture:(.*):\w+>$", 1), F.lit(""))


def _record(kind: str, record_id: Column, url: Column, block_type: str, block: Column, *more: Column) -> Column:
    """One WARC record without the two line breaks that end it. NULL headers are left out."""
    headers = F.concat_ws(
        "\r\n",
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        *more,
        F.lit(f"Content-Type: {block_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return F.concat(headers, F.lit("\r\n\r\n"), block)


def write_captures(
    pages: DataFrame, path: str, capture_id: str, url: str, payload: str, least_bytes: int = 1000
) -> None:
    """Write each row as a capture with the text ``payload`` in UTF-8 (NULL: empty).

    Among captures with equal payloads of at least ``least_bytes`` bytes only
    that with the largest id stores the payload. Ids should be unique; rows
    without one always store their payload.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    line_safe = F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    named = pages.select(F.col(capture_id).alias("id"), line_safe.alias("url"), body.alias("body"))
    large = named.select("id", F.sha1("body").alias("digest"), F.octet_length("body").alias("bytes")).where(F.col("bytes") >= least_bytes)
    holder = large.groupBy("digest", "bytes").agg(F.max("id").alias("holder"))
    revisits = large.join(holder, ["digest", "bytes"]).where("id != holder").select("id", "holder").distinct()
    rows = named.join(revisits, "id", "left")

    response_id, url_text = _record_id(F.col("id"), "response"), F.coalesce("url", F.lit("/"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response_id)
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("body"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body"), F.lit("\r\n\r\n")
    )
    response = _record("response", response_id, F.col("url"), "application/http; msgtype=response", F.concat(http, "body"), digest)
    refers_to = F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("holder"), "response"))
    revisit = _record(
        "revisit", response_id, F.col("url"), "application/http; msgtype=response", http, digest, refers_to, F.lit(f"WARC-Profile: {_REVISIT}")
    )
    request = _record(
        "request", _record_id(F.col("id"), "request"), F.col("url"), "application/http; msgtype=request",
        F.concat(F.lit("GET "), url_text, F.lit(" HTTP/1.1\r\n\r\n")), concurrent,
    )
    metadata = _record(
        "metadata", _record_id(F.col("id"), "metadata"), F.col("url"), "application/warc-fields",
        F.concat(F.lit("charset: utf-8\r\npayload-bytes: "), F.octet_length("body"), F.lit("\r\n")), concurrent,
    )
    records = F.array(request, F.when(F.col("holder").isNull(), response).otherwise(revisit), metadata)
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``.

    Returns ``type, record_id, concurrent_to, refers_to, url, headers, http,
    payload, payload_bytes, payload_digest``. For HTTP records ``http`` is the
    head of the message and ``payload`` its body, otherwise the whole block.
    Of a revisit, size and digest are those of the payload it refers to. A
    record that its file cuts off is an error.
    """
    parts = spark.read.option("lineSep", _VERSION).text(path)
    parts = parts.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part"))
    schema = (
        "type string, record_id string, concurrent_to string, refers_to string, url string, headers map<string,string>, "
        "http string, payload binary, payload_bytes long, payload_digest string"
    )
    return parts.mapInPandas(_parse_parts, schema)


def _parse_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from the text between version lines. A payload may hold such a line itself: its parts are rejoined."""
    held, held_file = None, None
    for batch in batches:
        out = []
        for file, part in zip(batch["file"], batch["part"]):
            if held is not None:
                if file != held_file:
                    raise ValueError(f"{held_file} ends inside a record")
                part = held + _VERSION.encode() + part
            if not part:
                continue
            head, _, rest = part.partition(b"\r\n\r\n")
            headers = dict(line.partition(": ")[::2] for line in head.decode("utf-8", "replace").split("\r\n"))
            size = int(headers["Content-Length"])
            held, held_file = (part, file) if len(rest) < size else (None, None)
            if held is None:
                out.append(_parsed(headers, rest[:size]))
        if out:
            yield pd.DataFrame(out)
    if held is not None:
        raise ValueError(f"{held_file} ends inside a record")


def _parsed(headers: dict[str, str], block: bytes) -> dict:
    http, payload = "", block
    if headers.get("Content-Type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = head.decode("utf-8", "replace")
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if headers["WARC-Type"] == "revisit":
        sizes = [line.partition(":")[2] for line in http.split("\r\n") if line.lower().startswith("content-length:")]
        size, digest = int(sizes[0]) if sizes else None, headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    return {
        "type": headers["WARC-Type"], "record_id": headers.get("WARC-Record-ID"), "concurrent_to": headers.get("WARC-Concurrent-To"),
        "refers_to": headers.get("WARC-Refers-To"), "url": headers.get("WARC-Target-URI"), "headers": headers, "http": http,
        "payload": payload, "payload_bytes": size, "payload_digest": digest,
    }


def captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit with its request and metadata.

    Both are found by the response they are concurrent to. If several name one
    response, that with the smallest record id counts; a missing one is NULL.
    """

    def beside(kind: str, *columns: str) -> DataFrame:
        own = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return own.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(F.struct("record_id", *columns)).alias(kind))

    main = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
    nested = main.join(beside("request", "url", "http"), "record_id", "left").join(beside("metadata", "payload"), "record_id", "left")
    metadata = F.struct("metadata.record_id", _fields(F.col("metadata.payload")).alias("fields"))
    return nested.withColumn("metadata", F.when(F.col("metadata").isNotNull(), metadata))


def _fields(block: Column) -> Column:
    lines = F.filter(F.split(F.decode(block, "UTF-8"), "\r\n"), lambda x: x != "")
    return F.str_to_map(F.array_join(lines, "\n"), F.lit("\n"), F.lit(": "))


def run_web_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as captures and read back: what the response, its request and its metadata say of each."""
    path = fresh_dir(spark, "captures")
    write_captures(read_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    found = captures(written(spark, read_records(spark, path), "capture-records"))
    return found.select(
        capture_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), capture_of(F.col("refers_to")).cast("long").alias("refers_to"),
        F.substring_index("request.http", "\r\n", 1).alias("request_line"),
        F.col("metadata.fields")["payload-bytes"].cast("long").alias("stated_bytes"),
    )
