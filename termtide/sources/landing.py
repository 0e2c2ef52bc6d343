"""Landing directory I/O: write incoming text to files and read files back as numbered lines."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtide.session import repartition_for_parallelism
from termtide.workspace import qualify_path

BLOCK_BYTES = 4 << 20
LINES_PER_CHUNK = 2_000

# Names that are safe on every file system and that Spark does not treat as hidden files.
_SAFE_FILE_NAME = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,200}\.csv\z"

# Success markers and checksum files that Hadoop writes alongside data files.
_MARKER_FILES = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)


def land_files(files_df: DataFrame, landing_dir: str) -> int:
    """Write each ``file_text`` to ``file_name`` in ``landing_dir`` and return the file count.

    Writes run on the executors and are idempotent under task retries. Any name that is not a plain
    CSV file name is replaced by its hash to prevent path traversal.
    """
    filesystem, root = _resolve_filesystem(files_df.sparkSession, landing_dir)
    filesystem.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                with filesystem.open_output_stream(f"{root}/{name.as_py()}") as file:
                    file.write(content.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    name = F.col("file_name")
    hashed_name = F.concat(F.sha2(name, 256), F.lit(".csv"))
    contents_df = files_df.select(
        F.when(name.rlike(_SAFE_FILE_NAME), name)
        .otherwise(hashed_name)
        .alias("file_name"),
        F.coalesce("file_text", F.lit("")).cast("binary").alias("content"),
    )
    # Creating a file costs far more than shuffling its text, so spread the writes across all tasks.
    counts_df = repartition_for_parallelism(contents_df, "file_name").mapInArrow(
        write_files, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def split_lines(
    files_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Split each ``file_text`` on LF or CRLF into one row per line.

    The columns are ``file_name``, the file's ``first_line``, a 1-based ``line_no`` and
    ``line_text``. An empty file yields one empty line. Lines are distributed across tasks in
    chunks, so even a single large file is parsed in parallel.
    """
    return _explode_lines(
        repartition_for_parallelism(
            _chunks(files_df, lines_per_chunk), "file_name", "_offset"
        )
    )


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the ``file_name`` and ``size`` of a directory's files, non-recursively, on an executor.

    Unlike Spark's scans, this includes empty files and names that start with ``_`` or ``.``. Only
    success markers and checksum files are excluded.
    """
    filesystem, root = _resolve_filesystem(spark, landing_dir)

    def list_dir(_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = filesystem.get_file_info(fs.FileSelector(root))
        files = [
            f for f in entries if f.is_file and not _MARKER_FILES.fullmatch(f.base_name)
        ]
        columns = {
            "file_name": [f.base_name for f in files],
            "size": [f.size for f in files],
        }
        yield from pa.table(columns).to_batches(10_000) if files else ()

    return spark.range(1, numPartitions=1).mapInArrow(
        list_dir, "file_name string, size long"
    )


def read_lines(
    files_df: DataFrame, landing_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the given files from :func:`list_files` into the format :func:`split_lines` returns.

    Each file is split into blocks that any task can read. A block owns the line following each of
    its line feeds, and the first block also owns the first line. Files are read as raw bytes, so
    neither the file size nor the block size affects the resulting lines.
    """
    filesystem, root = _resolve_filesystem(files_df.sparkSession, landing_dir)

    def open_file(block: dict) -> io.BufferedReader:
        return io.BufferedReader(
            filesystem.open_input_file(f"{root}/{block['file_name']}")
        )

    def count_line_feeds(block: dict) -> int:
        if block["start"] + block_bytes >= block["size"]:
            return 0
        with open_file(block) as file:
            file.seek(block["start"])
            return file.read(block_bytes).count(b"\n")

    def add_line_feed_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(map(count_line_feeds, batch.to_pylist()), pa.int64())
            yield batch.append_column("line_feeds", counts)

    def complete_line(prefix: bytes, rest: bytes) -> bytes:
        return (
            (prefix + rest)[:-1].removesuffix(b"\r")
            if rest.endswith(b"\n")
            else prefix + rest
        )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with open_file(block) as file:
                file.seek(block["start"])
                text = file.read(block_bytes)
                if block["start"]:
                    _, line_feed, text = text.partition(b"\n")
                    if not line_feed:
                        continue
                text = complete_line(text, file.readline())
                file.seek(0)
                row = [
                    block["file_name"],
                    block["_offset"],
                    complete_line(b"", file.readline()),
                    text,
                ]
            yield pa.record_batch(
                [[value] for value in row], ["name", "offset", "first", "text"]
            )

    block_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes)
    )
    blocks_df = files_df.select(
        "file_name", "size", F.explode(block_starts).alias("start")
    )
    counts_df = repartition_for_parallelism(blocks_df, "file_name", "start").mapInArrow(
        add_line_feed_counts, "file_name string, size long, start long, line_feeds long"
    )
    preceding_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = counts_df.withColumn(
        "_offset", F.zeroifnull(F.sum("line_feeds").over(preceding_window) + 1)
    )
    contents_df = repartition_for_parallelism(
        offsets_df, "file_name", "start"
    ).mapInArrow(read_blocks, "name string, offset long, first binary, text binary")
    chunks_df = contents_df.select(
        "name",
        F.col("first").cast("string"),
        "offset",
        _lines(F.col("text").cast("string")),
    )
    return _explode_lines(
        chunks_df.toDF("file_name", "first_line", "_offset", "_chunk")
    )


def _lines(text: Column) -> Column:
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def _chunks(files_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Split each file into chunks of lines; ``_offset`` is the number of lines before a chunk."""
    split_df = files_df.select(
        "file_name", _lines(F.coalesce("file_text", F.lit(""))).alias("_lines")
    )

    def build_chunk(offset: Column) -> Column:
        lines = F.slice("_lines", offset + 1, lines_per_chunk)
        return F.struct(offset.alias("_offset"), lines.alias("_chunk"))

    offsets = F.sequence(F.lit(0), F.size("_lines") - 1, F.lit(lines_per_chunk))
    chunks_df = split_df.select(
        "file_name",
        F.get("_lines", 0).alias("first_line"),
        F.transform(offsets, build_chunk).alias("_chunks"),
    )
    return chunks_df.select("file_name", "first_line", F.inline_outer("_chunks"))


def _explode_lines(chunks_df: DataFrame) -> DataFrame:
    lines_df = chunks_df.select(
        "file_name", "first_line", "_offset", F.posexplode_outer("_chunk")
    )
    return lines_df.selectExpr(
        "file_name", "first_line", "1L + _offset + pos AS line_no", "col AS line_text"
    )


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
