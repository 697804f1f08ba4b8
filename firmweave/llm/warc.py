"""Archive web pages as WARC 1.1 files, compressed record by record with a shared Zstandard dictionary.

Each record is a separate frame, which allows random access by offset. Small frames compress poorly because each
repeats the same headers and markup; a dictionary trained on the records compensates for this. Following the
``.warc.zst`` format, each file starts with a skippable frame that holds the dictionary::

    archives/part-00000-0000.warc.zst   [dictionary] [record] [record] ...
    index.parquet                       page_id, url, record_type, file, offset, length

Payloads are deduplicated: a shared payload is stored once, and the other pages reference it with ``revisit`` records.
"""

import hashlib
import os
import re
import string
import struct
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import count
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, when
from pyspark.sql.pandas.types import from_arrow_schema

from firmweave.operators.skew import skew_join
from firmweave.settings import DEFAULTS, default_output_dir

# Defined by the WARC specifications: the dictionary frame's magic number and the revisit profile URI.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DICTIONARY_BYTES = 112_640
# A dictionary helps most at the start of a frame, so training payloads are truncated to this length.
SAMPLE_PAYLOAD_BYTES = 16_384
READ_BYTES = 8_192
OUTPUT_BATCH_BYTES = 4 << 20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# DuckDB reference query for ``warc_round_trip``, computed directly from the pages table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND first_page_id < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_page_id, NULL) AS refers_to
FROM payloads
"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archives back and return each record's metadata."""
    archive_dir = f"{output_dir or default_output_dir(spark)}/warc"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(pages, archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# Writing


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime = DEFAULTS.run_time,
    min_revisit_bytes: int = 100,
    max_sample_records: int = 2_000,
    file_bytes: int = 32 << 20,
) -> None:
    """Write one record per page, with its UTF-8 encoded ``html`` as the payload, and an index of the records.

    Among pages with the same payload, the lowest ``page_id`` gets the response record and the rest get revisit records.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. A page with a null ID is archived but
    never referenced by a revisit. Duplicate rows produce duplicate records. Empty input produces an empty index and no
    archives. The dictionary is omitted if there is too little training data. Large pages are never split across
    records. Extra columns are ignored.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        archive_dir: A new directory on a file system that both Spark and PyArrow can access from every executor.
        captured_at: Capture timestamp of the records, in UTC.
        min_revisit_bytes: Minimum payload size to deduplicate. Below it, a reference is larger than the payload.
        max_sample_records: Maximum number of records used to train the dictionary.
        file_bytes: File size at which a task rolls over to a new file.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    sample = (
        payloads.sample(min(1.0, max_sample_records / max(1, pages.count())), seed=0)
        .withColumn("payload", substring("payload", 1, SAMPLE_PAYLOAD_BYTES))
        .orderBy("digest", "page_id")
        .take(max_sample_records)
    )
    dictionary = train_dictionary(
        [format_record(page.asDict(), date) for page in sample]
    )

    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(when(col("page_id").isNotNull(), F.struct("page_id", "url"))).alias(
                "original"
            ),
        )
        .where(col("copies") > 1)
        .drop("copies")
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    write_fn = partial(
        _write_files,
        archive_dir=archive_dir,
        dictionary=dictionary,
        date=date,
        file_bytes=file_bytes,
    )

    # Sorting makes task retries idempotent. The index is committed only after all files are complete.
    (
        skew_join(payloads, originals, "digest", "left")
        .withColumn("original", when(is_revisit, col("original")))
        .sortWithinPartitions("page_id", "url", "digest")
        .mapInArrow(write_fn, from_arrow_schema(INDEX_SCHEMA))
        .write.parquet(f"{archive_dir}/index.parquet")
    )


def train_dictionary(records: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on the records. Return empty bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page with ``page_id``, ``url``, ``payload`` and ``digest`` as a WARC record.

    A page with an ``original`` becomes a revisit, which omits the payload but keeps the HTTP headers with its length.
    """

    def get_target_uri(record: dict) -> str:
        return quote(record["url"] or "about:blank", safe=string.punctuation)

    def build_record_id(record: dict) -> str:
        name = f"{get_target_uri(record)} {record['page_id']} {page['digest']} {date}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    original = page.get("original")
    payload = page["payload"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": get_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _write_files(
    batches: Iterator[pa.RecordBatch],
    archive_dir: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages and yield their index rows. Each file uses a temporary path until it is complete."""
    location = (
        re.sub("^s3a:", "s3:", archive_dir)
        if urlsplit(archive_dir).scheme
        else os.path.abspath(archive_dir)
    )
    fs, base_dir = FileSystem.from_uri(f"{location}/archives")
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=compression_dict, write_checksum=True
    )
    pages = (page for batch in batches for page in batch.to_pylist())

    for file_number in count():
        if (page := next(pages, None)) is None:
            return
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_number:04d}.warc.zst"
        )
        index_rows = []
        temp_path = f"{base_dir}/_{uuid4().hex}.unfinished"
        fs.create_dir(base_dir)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            if dictionary:
                dict_payload = zstandard.ZstdCompressor(write_checksum=True).compress(
                    dictionary
                )
                file.write(
                    struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dict_payload))
                    + dict_payload
                )
            while page is not None:
                frame = compressor.compress(format_record(page, date))
                record_type = "revisit" if page["original"] else "response"
                index_rows.append(
                    (
                        page["page_id"],
                        page["url"],
                        record_type,
                        file_name,
                        file.tell(),
                        len(frame),
                    )
                )
                file.write(frame)
                page = next(pages, None) if file.tell() < file_bytes else None
        fs.move(temp_path, f"{base_dir}/{file_name}")
        yield pa.record_batch(list(zip(*index_rows)), schema=INDEX_SCHEMA)


# Reading


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records of all archives in a directory, using each file's embedded dictionary.

    For a revisit, ``payload`` is null and ``refers_to`` identifies the page that stores it. ``payload_bytes`` and
    ``payload_digest`` always describe the full payload. A corrupt file fails the job.
    """
    files = spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select("content").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"]:
            for record in parse_archive(memoryview(content.as_buffer())):
                rows.append(record)
                buffered_bytes += record["payload_bytes"] + 1024
                if buffered_bytes >= OUTPUT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def parse_archive(content: bytes | memoryview) -> Iterator[dict]:
    """Parse the bytes of one archive file and yield its response and revisit records."""
    dictionary = None
    magic, length = struct.unpack_from("<II", content)
    if magic == DICTIONARY_FRAME_MAGIC:
        dict_bytes = bytes(content[8 : 8 + length])
        content = content[8 + length :]
        is_compressed = dict_bytes.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_bytes) if is_compressed else dict_bytes
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    offset = 0

    while offset < len(content):
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := content[offset : offset + READ_BYTES]):
                raise ValueError("The archive is damaged: its last record is cut off.")
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk) - len(frame_decoder.unused_data)

        warc_header, _, body = b"".join(parts).partition(b"\r\n\r\n")
        lines = [line.partition(":") for line in warc_header.decode().split("\r\n")[1:]]
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if fields["warc-type"] not in ("response", "revisit"):
            continue

        http_header, _, payload = body[: int(fields["content-length"])].partition(
            b"\r\n\r\n"
        )
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if fields["warc-type"] == "revisit":
            payload = None
            payload_bytes = int(
                re.search(rb"(?i)content-length: *(\d+)", http_header)[1]
            )
        elif hashlib.sha256(payload).hexdigest() == digest:
            payload_bytes = len(payload)
        else:
            raise ValueError(
                f"The archive is damaged: {fields['warc-record-id']} doesn't match its digest."
            )
        page_id = fields.get("warc-page-id")
        refers_to = fields.get("warc-refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": payload_bytes,
            "payload_digest": digest,
            "payload": payload,
        }
