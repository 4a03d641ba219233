"""WARC archives whose records can be read one by one."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.session import bounded_broadcast

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Bytes of a compressed archive that are read at once.
CHUNK = 1 << 20
RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def shared_uri(spark: SparkSession, path: str) -> str:
    """The full address of a path, with its file system, as every executor can open it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least: int = 100) -> DataFrame:
    """Add ``digest``, ``n_bytes`` and ``refers_to``, the smallest id with the same payload if that is another.

    Payloads under ``least`` bytes refer to nothing. A null payload is empty.
    Only digests are grouped, so a page that a third of all rows repeat costs no more than others.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    marked = pages.withColumns({"digest": F.sha2(payload, 256), "n_bytes": F.octet_length(payload).cast("long")})
    first = (marked.where(F.col("n_bytes") >= least).groupBy("digest")
             .agg(F.min(id_col).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    joined = marked.join(bounded_broadcast(first), "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("_first").eqNullSafe(F.col(id_col)), F.col("_first"))).drop("_first")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "2000-01-01T00:00:00Z",
) -> None:
    """Write one record per page; each file is a single gzip stream.

    A page whose payload an earlier id has becomes a ``revisit`` without a
    body, which names the ``response`` and keeps digest and length. A null
    URL gets the record's id as its address. Rows that repeat an id give as many records.
    """
    rows = mark_revisits(pages.select(id_col, url_col, payload_col), id_col, payload_col)
    name = lambda c: F.concat(F.lit("urn:record:"), F.coalesce(c.cast("string"), F.lit("")))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    again = F.col("refers_to").isNotNull()
    body = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), F.coalesce(F.col(payload_col), F.lit(""))))
    url = F.coalesce(F.regexp_replace(url_col, r"[\x00-\x20\x7F]", "%20"), name(F.col(id_col)))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), name(F.col(id_col)), F.lit(">"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        F.when(again, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<"), name(F.col("refers_to")), F.lit(">"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("X-Payload-Length", F.col("n_bytes").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def inflate(stream) -> Iterator[bytes]:
    """Contents of a gzip file of one or many members, a chunk at a time."""
    unzip, inside = zlib.decompressobj(31), False
    while data := stream.read(CHUNK):
        while data:
            yield unzip.decompress(data)
            data, inside = unzip.unused_data, not unzip.eof
            if unzip.eof:
                unzip = zlib.decompressobj(31)
    if inside:
        raise ValueError("the archive ends inside a gzip member")


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records of a stream; holds one record and one chunk at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (head := held.find(b"\r\n\r\n")) >= 0:
            size = head + 4 + int(header(bytes(held[:head]))["content-length"]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("the archive ends inside a record")


def header(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode().split("\r\n")[1:])
    return {key.lower(): value.strip() for key, _, value in lines}


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite gzip archives so that every record is a gzip member of its own.

    Each file is inflated once, from start to end, in bounded memory. Beside
    each new file stands an index, ``<name>.idx``, with the offset and size of
    every record. Returns that index (``file``, ``offset``, ``size``) of all
    files. A task that runs again writes the same files: each appears under
    its name only once it is complete.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    source, target = shared_uri(spark, source), shared_uri(spark, target)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = path.rsplit("/", 1)[1]
                store, old = fs.FileSystem.from_uri(f"{source}/{name}")
                _, new = fs.FileSystem.from_uri(f"{target}/{name}")
                store.create_dir(new.rsplit("/", 1)[0])
                part, lines, at = f"{new}.{uuid.uuid4().hex}", [], 0
                with store.open_input_stream(old, compression=None) as stream, store.open_output_stream(part, compression=None) as out:
                    for record in records(inflate(stream)):
                        zipped = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = zipped.compress(record) + zipped.flush()
                        out.write(member)
                        lines.append(f"{at},{len(member)}\n")
                        at += len(member)
                with store.open_output_stream(f"{part}.idx", compression=None) as out:
                    out.write("".join(lines).encode())
                store.move(part, new)
                store.move(f"{part}.idx", f"{new}.idx")
                yield pa.RecordBatch.from_arrays([pa.array([new])], ["file"])

    # One task a file: a single gzip stream can only be read from its start.
    written = files.repartition(max(1, files.count())).mapInArrow(rewrite, "file string")
    written.write.format("noop").mode("overwrite").save()
    return archive_index(spark, target)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Offsets of all records of normalised archives, from the indexes beside them."""
    lines = spark.read.schema("offset long, size long").option("pathGlobFilter", "*.idx").csv(path)
    return lines.select(F.regexp_replace(F.col("_metadata.file_path"), r"\.idx$", "").alias("file"), "offset", "size")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` lists, each by its own offset.

    Pass a filtered index to read only some. Payload, length and digest are
    taken from the body; a revisit has none and reports what its header says.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (f.split() for f in RECORD.split(", "))])
        at, archive = None, None
        for batch in batches:
            rows, held = [], 0
            for file, offset, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != at:
                    store, path = fs.FileSystem.from_uri(file.replace("file:/", "file:///", 1) if "://" not in file else file)
                    at, archive = file, store.open_input_file(path)
                archive.seek(offset)
                rows.append(parse(zlib.decompress(archive.read(size), 31)))
                held += len(rows[-1]["payload"] or b"")
                if held > 8 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return index.select("file", "offset", "size").mapInArrow(fetch, RECORD)


def parse(record: bytes) -> dict:
    head, _, body = record[:-4].partition(b"\r\n\r\n")
    fields = header(head)
    row = {"record_id": fields["warc-record-id"][1:-1], "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to", "")[1:-1] or None, "payload": None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           "payload_bytes": int(fields.get("x-payload-length", 0))}
    if row["record_type"] != "revisit":
        payload = body.partition(b"\r\n\r\n")[2]
        row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    return row


def record_number(name: Column) -> Column:
    """The page id in a record's name; null where it had none."""
    return F.regexp_extract(name, r"^urn:record:(-?\d+)$", 1).try_cast("long")
