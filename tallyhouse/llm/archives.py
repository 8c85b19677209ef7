"""Read ARC and WARC web archives into DataFrames, and write gzipped records.

All I/O uses Spark's built-in readers and writers, so archives can be on any storage that Spark
supports, and a failed task leaves no partial file.
"""

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when

from tallyhouse.llm import archive_formats
from tallyhouse.llm.archive_formats import RECORD_SCHEMA, Record
from tallyhouse.llm.batches import SLICE_BYTES, SLICE_ROWS, Columns, map_partitions
from tallyhouse.sources.files import list_child_names, rename

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path or glob as (archive, content) rows.

    A task loads one file's raw bytes at a time and decompresses them record by record, so each
    file must fit in executor memory. A typical 100 MB ARC file does.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(col("path").alias("archive"), "content")


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse ARC version 1 or 2 files into rows of `archive` plus the `RECORD_SCHEMA` columns.

    `headers` holds the header line's fields, named as in `ARC_FIELDS`. Null or empty content
    yields no records. Each corrupt region yields a row with a `problem` and null headers.
    """
    return _parse_archives(files, archive_formats.arc_records)


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files like `parse_arc`, adding columns for the standard headers.

    `intact` is true if the block matches its declared SHA-256 digest, and null if there is none.
    """
    headers = col("headers")
    declared_digest = headers["warc-block-digest"]
    computed_digest = concat(
        lit("sha256:"), sha2(concat("http_headers", "payload"), 256)
    )
    return _parse_archives(files, archive_formats.warc_records).withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "captured_at": headers["warc-date"].try_cast("timestamp"),
            "refers_to": headers["warc-refers-to"],
            "intact": when(
                declared_digest.rlike("^sha256:[0-9a-f]{64}$"),
                declared_digest == computed_digest,
            ),
        }
    )


def write_records(
    records: DataFrame,
    output_dir: str,
    extension: str,
    preamble: bytes = b"",
    level: int = 1,
) -> None:
    """Write the binary `record` column to a new directory, with one file per partition.

    Each row becomes a gzip member, and each file starts with `preamble` if given. `level` is the
    zlib compression level, from 1 to 9.
    """

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        prefix = [preamble] if preamble else []
        for batch in batches:
            yield [
                [
                    _compress_unterminated_member(record, level)
                    for record in prefix + batch[0].to_pylist()
                ]
            ]
            prefix = []

    members = map_partitions(
        records.select("record").dropna(), compress_partition, "member binary"
    )
    members = members.select(col("member").cast("string"))
    members.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    for name in list_child_names(spark, output_dir, "part-*.txt"):
        rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{extension}",
        )


def _compress_unterminated_member(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte that Spark writes as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is
    nonzero for records of 16 MiB or more, so an empty member is appended in that case.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _parse_archives(
    files: DataFrame, reader: Callable[[bytes], Iterator[Record]]
) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for record in reader(file["content"] or b""):
                rows.append((file["archive"], *record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows, strict=True))

    schema = f"archive string, {RECORD_SCHEMA}"
    return map_partitions(files.select("archive", "content"), parse_partition, schema)
