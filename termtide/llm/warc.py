"""Write pages to deduplicated WARC archives, read archives, and resolve revisit records.

Tasks read and write files through PyArrow, so the directory must be on a file system it supports,
such as a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtide.llm import warc_records as records
from termtide.llm.columns import fingerprint, text_or_empty
from termtide.llm.joins import broadcast_if_small, salted_join
from termtide.session import repartition_for_parallelism
from termtide.workspace import materialize, qualify_path

MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, date string,"
    " payload_digest string, refers_to_record string, payload_bytes bigint, payload binary"
)

_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 256
_GZIP_WBITS = 31


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new directory and return its manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is stored as a response and the rest as revisits of it. Null ids sort last, and ties are
    broken by a row digest. Null HTML is treated as empty, a null URL becomes ``about:blank``, rows
    are deduplicated, and other columns are ignored. Each record is a separate gzip member.

    Only headers are shuffled by digest. Payloads are not shuffled if the set of duplicates is small
    enough to broadcast; otherwise they are shuffled once, by record. Only files listed in the
    manifest belong to the archive, so orphaned files from failed tasks are never read.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    captures = captures.withColumn(
        "key", fingerprint(*map(F.col, ("page_id", "url", "content")))
    )

    duplicates = materialize(_find_duplicate_captures(captures, min_revisit_bytes))
    responses = captures.join(
        broadcast_if_small(duplicates.select("key")), "key", "left_anti"
    )
    dup_response_keys = duplicates.where(F.col("original").isNull()).select("key")
    if not dup_response_keys.isEmpty():
        dup_responses = captures.join(
            broadcast_if_small(dup_response_keys), "key", "left_semi"
        )
        responses = responses.unionByName(dup_responses.dropDuplicates(["key"]))
    revisits = duplicates.where(F.col("original").isNotNull())
    rows = responses.drop("content").unionByName(revisits, allowMissingColumns=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (_serialize_row(row, date) for row in _rows(batches))
        for first_record in serialized:
            pending = chain([first_record], serialized)
            manifest_entry = _write_file(
                folder, pending, date, file_bytes, compression_level
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    rows.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI, record count and size in bytes of each file in an archive's manifest."""
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_archives(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the WARC file URIs in the ``file`` column.

    Each file is streamed once, and files ending in ``.gz`` are decompressed. For responses,
    ``payload_digest`` and ``payload_bytes`` are computed from the payload. Revisits take their
    digest from the header and have a null size and payload.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, batch_bytes = [], 0
        for row in chain.from_iterable(
            _read_file(entry["file"]) for entry in _rows(batches)
        ):
            buffer.append(row if with_payloads else row | {"payload": None})
            batch_bytes += len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES or len(buffer) >= 16 * _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return repartition_for_parallelism(
        files.select("file").dropna().distinct()
    ).mapInArrow(read_partition, schema)


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """Join the revisit records from :func:`read_archives` to their original responses.

    Each revisit gets the original's ``payload_bytes`` and ``payload``, plus its page id as
    ``refers_to``. The original is looked up by record id. If that record is missing, as in archives
    merged from several crawls, the response with the same digest and the smallest page id is used.
    Unmatched revisits keep their null values.

    Originals are matched using headers only. Each payload is then shuffled at most once. If the set
    of originals is small enough to broadcast, only payloads referenced by a revisit are shuffled.
    """
    # Materialize the records so that the generated ids stay stable even if executors fail.
    row_id = F.monotonically_increasing_id().alias("number")
    archived = materialize(
        archived.select(*StructType.fromDDL(RECORD_SCHEMA).names, row_id)
    )
    is_response = F.col("record_type") == "response"
    responses = archived.where(is_response)
    revisits = materialize(
        _join_originals(archived.where(~is_response).drop("payload"), responses)
    )

    ref_counts = materialize(revisits.groupBy("number").count())
    payloads = responses.select("number", "payload").dropna()
    payloads = payloads.join(broadcast_if_small(ref_counts), "number", "left_semi")
    resolved = salted_join(
        revisits, payloads, "number", "left", spread_by="record_id", sizes=ref_counts
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("number")


def _join_originals(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the original's ``number``, ``payload_bytes`` and page id (``refers_to``) to revisits."""
    original = F.struct(
        F.isnull("page_id").alias("last"), "page_id", "payload_bytes", "number"
    )

    def lookup_original(
        df: DataFrame, left_key: str, right_key: str, alias: str
    ) -> DataFrame:
        originals = responses.groupBy(F.col(right_key).alias(left_key)).agg(
            F.min(original).alias(alias)
        )
        key_counts = revisits.groupBy(left_key).count()
        return salted_join(
            df, originals, left_key, "left", spread_by="record_id", sizes=key_counts
        )

    joined = lookup_original(revisits, "refers_to_record", "record_id", "named")
    joined = lookup_original(joined, "payload_digest", "payload_digest", "alike")
    best_match = F.coalesce("named", "alike")
    column_map = {
        "number": "number",
        "payload_bytes": "payload_bytes",
        "refers_to": "page_id",
    }
    resolved = joined.withColumns(
        {name: best_match[field] for name, field in column_map.items()}
    )
    return resolved.drop("named", "alike")


def _find_duplicate_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the headers of revisits and of duplicate response rows (null ``original``)."""
    headers = materialize(
        captures.select(
            "key",
            "page_id",
            "url",
            F.unhex("content").alias("content"),
            F.unhex(F.sha1("payload")).alias("sha1"),
            F.octet_length("payload").alias("payload_bytes"),
        )
    )
    canonical = F.min(
        F.struct(F.isnull("page_id").alias("last"), "page_id", "key", "url")
    )
    groups = headers.groupBy("content").agg(
        canonical.alias("first"), F.count("*").alias("count")
    )
    dup_groups = materialize(groups.where(F.col("count") > 1))
    members = salted_join(
        headers, dup_groups.drop("count"), "content", spread_by="key", sizes=dup_groups
    )

    is_revisit = (F.col("key") != F.col("first.key")) & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    original = F.when(is_revisit, F.col("first")).alias("original")
    row_counts = members.groupBy(
        "key", "page_id", "url", "sha1", "payload_bytes", original
    ).count()
    return row_counts.where(F.col("original").isNotNull() | (F.col("count") > 1)).drop(
        "count"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _serialize_row(row: dict, date: str) -> bytes:
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": records.record_id(row["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": records.encode_target_uri(row["url"]),
        records.PAGE_ID_FIELD: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        fields["WARC-Payload-Digest"] = f"sha1:{records.digest(payload)}"
        return records.format_record(
            fields, records.build_http_headers(len(payload)) + payload
        )
    fields |= {
        "WARC-Payload-Digest": f"sha1:{records.encode_base32(row['sha1'])}",
        "WARC-Profile": records.REVISIT_PROFILE,
        "WARC-Refers-To": records.record_id(original["key"]),
        "WARC-Refers-To-Target-URI": records.encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return records.format_record(
        fields, records.build_http_headers(row["payload_bytes"])
    )


def _write_file(
    folder: str, serialized: Iterator[bytes], date: str, file_bytes: int, level: int
) -> dict:
    """Write records until the file reaches ``file_bytes``, using a name unique to this attempt."""
    file_id = uuid.uuid4()
    name = f"{file_id.hex}.warc.gz"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = records.format_record(
        fields, b"software: termtide\r\nformat: WARC File Format 1.1\r\n"
    )
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        f"{path}/{name}.open", None, buffer_size=2**20
    ) as file:
        count, size = 0, file.write(zlib.compress(warcinfo, level, _GZIP_WBITS))
        for record in serialized:
            count, size = count + 1, size + file.write(
                zlib.compress(record, level, _GZIP_WBITS)
            )
            if size >= file_bytes:
                break
    filesystem.move(f"{path}/{name}.open", f"{path}/{name}")
    return {"file": name, "records": count, "bytes": size}


def _read_file(uri: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(filesystem.open_input_stream(path), 2**20) as stream:
        for fields, block in records.parse_records(stream):
            if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
                continue
            page_id = fields.get(records.PAGE_ID_FIELD.lower())
            row = {
                "file": uri,
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": page_id and int(page_id),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "payload_digest": fields.get("warc-payload-digest", "").partition(":")[
                    2
                ]
                or None,
                "refers_to_record": fields.get("warc-refers-to"),
                "payload": None,
            }
            if record_type == "response":
                payload = records.extract_http_payload(block)
                row.update(payload=payload, payload_bytes=len(payload))
                row["payload_digest"] = records.digest(payload)
            yield row


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
