"""A content-addressed archive of WARC records (ISO 28500).

A record consists of a ``header`` (every byte before the payload), a ``payload`` and two CRLFs. An
archive folder stores the headers verbatim in one Parquet table and the deduplicated payloads, keyed
by SHA-256, in another. Joining the two restores the original records byte for byte.

Payloads are shuffled once, on write. Their table is bucketed by address, so reads shuffle only the
headers. To avoid skew, records of a heavily referenced payload are salted with a ``share`` column,
and the payload is replicated for each salt value.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from gzip import GzipFile
from io import BytesIO
from itertools import batched
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    first,
    format_string,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from linktime.functions.draws import hash_randint
from linktime.llm.documents import TEXT_CODEC, text_or_empty
from linktime.llm.expressions import let
from linktime.settings import get_shuffle_partitions
from linktime.sources import files
from linktime.sources.scratch import materialize
from linktime.sources.tables import write_parquet

RECORD_END = b"\r\n\r\n"
RECORDS_PER_SHARE = 100

# Extension fields that link a record, and the record it revisits, to rows of the page table.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_ID_FIELD = "Refers-To-Page-ID"

# Standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_FILE = "archive.json"
_RECORDS_PER_BATCH = 64


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes the ``response`` and the rest become ``revisit`` records. Null ids sort lowest, and
    among duplicate rows only one is the response. Null html is treated as empty and a null url as
    ``about:blank``. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = text_or_empty(pages, "html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        _to_target_uri(col("url")).alias("uri"),
        monotonically_increasing_id().alias("serial"),
        _content_address(payload),
        payload_digest(payload).alias("digest"),
        length(payload).alias("bytes"),
    )
    captures = materialize(captures, "captures")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_ref = struct(
        "page_id", "uri", _record_id(lit(date), *captures.columns).alias("id")
    )
    captures = captures.withColumn("own", record_ref)
    originals = (
        captures.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("own").alias("original"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    is_revisit = coalesce(col("original.id") != col("own.id"), lit(False))
    headers = captures.join(
        materialize(originals, "originals"), "address", "left"
    ).select(
        _build_page_header(date, is_revisit).alias("header"),
        "address",
        (~is_revisit).alias("inline"),
    )
    _write_archive(headers, pages.select(payload.alias("payload")), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive records from ``read_warc_files``, including each one's source file and offset."""
    headers = records.select(
        "file",
        "offset",
        "header",
        _content_address(col("payload")),
        lit(True).alias("inline"),
    )
    _write_archive(headers, records.select("payload"), folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each original ``record`` in an archive, with its ``header`` and full ``payload``.

    For a revisit, ``record`` omits the payload but the ``payload`` column is still populated. A
    payload that is missing or no longer matches its content address raises an error.
    """
    manifest = files.read_json(spark, files.join(folder, _MANIFEST_FILE))
    headers = spark.read.parquet(files.join(folder, "headers"))
    with _temporary_table_name(spark) as name:
        location = re.sub(r"['\\]", r"\\\g<0>", files.join(folder, "payloads"))
        spark.sql(
            f"CREATE TABLE {name} (address string, payload binary, shares bigint) USING parquet "
            f"CLUSTERED BY (address) INTO {int(manifest['buckets'])} BUCKETS LOCATION '{location}'"
        )
        payloads = spark.table(name)

    unsalted_records = headers.filter("share = 0").join(
        payloads.hint("merge"), "address", "left"
    )
    extra_salts = explode(sequence(lit(1), col("shares") - 1))
    replicated_payloads = (
        payloads.filter("shares > 1").withColumn("share", extra_salts).hint("merge")
    )
    salted_records = headers.filter("share > 0").join(
        replicated_payloads, ["address", "share"], "left"
    )

    payload = col("payload")
    integrity_error = raise_error(concat(lit("missing or damaged payload "), "address"))
    verified = when(_content_address(payload) == col("address"), payload).otherwise(
        integrity_error
    )
    inline_payload = when(col("inline"), payload).otherwise(lit(b""))
    return (
        unsalted_records.unionByName(salted_records)
        .withColumn("payload", verified)
        .withColumn("record", concat("header", inline_payload, lit(RECORD_END)))
        .drop("share", "shares", "inline")
    )


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write each ``record`` to uncompressed WARC files in a new folder, one file per partition."""
    unterminated = substr("record", lit(1), length("record") - len(RECORD_END))
    records.select(unterminated.cast("string")).write.text(
        str(folder), lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip WARC files as rows of ``file``, ``offset``, ``header`` and ``payload``.

    Each file is loaded whole by one task and must be under 2 GB. Malformed files raise an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for records in batched(
                    _parse_warc_records(file_path.as_py(), content.as_py()),
                    _RECORDS_PER_BATCH,
                ):
                    yield pa.RecordBatch.from_pylist(list(records))

    binary_files = (
        spark.read.format("binaryFile").load(str(path)).select("path", "content")
    )
    schema = "file string, offset bigint, header binary, payload binary"
    return binary_files.mapInArrow(parse_files, schema)


def extract_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC field in a record's header, or null if missing or empty."""
    fields = substring_index(header.cast("string"), RECORD_END.decode(), 1)
    value = regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1)
    return nullif(value, lit(""))


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32, the format WARC tools use.

    Each group of ten hex digits encodes to eight base32 symbols.
    """

    def to_base32(sha1: Column) -> Column:
        groups = (conv(substring(sha1, start, 10), 16, 32) for start in (1, 11, 21, 31))
        symbols = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(
            symbols, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
        )

    return let(F.sha1(payload), to_base32)


def _write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write an archive from one header and one payload per record. The manifest is written last."""
    spark = headers.sparkSession
    if files.child_names(spark, folder):
        raise FileExistsError(folder)

    payload = col("payload")
    fingerprint = struct(length("payload"), xxhash64("payload"))
    collision_error = raise_error(lit("different payloads have the same SHA-256"))
    verified = when(F.min(fingerprint) == F.max(fingerprint), first(payload)).otherwise(
        collision_error
    )
    deduplicated = payloads.groupBy(_content_address(payload)).agg(
        verified.alias("payload"), ceil(count("*") / RECORDS_PER_SHARE).alias("shares")
    )
    # With as many buckets as shuffle partitions, each bucket is written by one task as one file.
    num_buckets = get_shuffle_partitions(spark)
    location = files.join(folder, "payloads")
    with _temporary_table_name(spark) as name:
        deduplicated.write.bucketBy(num_buckets, "address").sortBy(
            "address"
        ).saveAsTable(name, "parquet", path=location, compression=TEXT_CODEC)

    salt_counts = spark.read.schema("address string, shares bigint").parquet(location)
    hot_keys = salt_counts.filter("shares > 1")
    salt = hash_randint(coalesce("shares", lit(1)), 0, *headers.columns)
    salted_headers = (
        headers.join(hot_keys, "address", "left")
        .withColumn("share", salt)
        .drop("shares")
    )
    write_parquet(salted_headers, files.join(folder, "headers"), compression=TEXT_CODEC)
    files.create_json(
        spark, files.join(folder, _MANIFEST_FILE), {"buckets": num_buckets}
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"warc_payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _content_address(payload: Column) -> Column:
    return sha2(payload, 256).alias("address")


def _to_target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _record_id(*values: Column | str) -> Column:
    digest = F.sha1(concat_ws("\n", *values))
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _build_page_header(date: str, is_revisit: Column) -> Column:
    """Build the WARC and HTTP headers for a capture, omitting fields with null values."""
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "bytes",
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("own.id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id"),
        REFERS_TO_PAGE_ID_FIELD: when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _parse_warc_records(file_path: str, content: bytes) -> Iterator[dict]:
    stream = (
        GzipFile(fileobj=BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else BytesIO(content)
    )
    offset = 0
    while warc_header := stream.readline():
        while not warc_header.endswith(RECORD_END) and (line := stream.readline()):
            warc_header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            length_match
            and warc_header.startswith(b"WARC/")
            and stream.read(4) == RECORD_END
        ):
            raise ValueError(f"malformed WARC record at byte {offset} of {file_path}")
        is_http = re.search(
            rb"(?i)\r\nContent-Type:[ \t]*application/http", warc_header
        )
        http_header, sep, payload = (
            block.partition(RECORD_END) if is_http else (b"", b"", block)
        )
        yield {
            "file": file_path,
            "offset": offset,
            "header": warc_header + http_header + sep,
            "payload": payload,
        }
        offset += len(warc_header) + len(block) + len(RECORD_END)
