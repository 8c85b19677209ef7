"""Convert legacy ARC archives to WARC 1.1.

An ARC header line has only a URL, an IP address, a compact date, a media type and a length, plus
five more fields in version 2. The remaining WARC headers are derived: a record id from the archive
and offset, an ISO timestamp, a record type from the URL and content, and SHA-256 digests. Payloads
are deduplicated by writing repeat captures as `revisit` records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from tallyhouse.llm.archive_formats import ARC_DESCRIPTION_SCHEME, ARC_FIELDS
from tallyhouse.llm.archives import parse_arc, write_records
from tallyhouse.llm.corpus import join_with_prefilter
from tallyhouse.sources.scratch import materialize, scratch_scope

MIN_REVISIT_BYTES = 100

# The WARC profile URI for a revisit with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The namespace for URLs in name-based UUIDs (RFC 4122).
_UUID_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")

_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert(
    files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert (archive, content) ARC files into `.warc.gz` files in a new directory, `output_dir`.

    File descriptions become `warcinfo` records, HTTP captures `response`, and all others
    `resource`. Complete captures with identical payloads of at least `min_revisit_bytes` are
    deduplicated: the first is kept and the rest become `revisit` records that refer to it.
    `precedence` is the sort key, a column over the output of `parse_arc`, and defaults to the
    capture date. Ties are broken by file and offset. Duplicate input files are each converted.

    Truncated records are kept and flagged, and invalid dates default to the Unix epoch. Returns
    parse errors as (archive, offset, problem) rows. Null files, empty files and empty input
    produce no records. Other columns are ignored.
    """
    records = _with_warc_metadata(parse_arc(files), min_revisit_bytes)
    sort_key = col("date") if precedence is None else precedence
    index_columns = (
        "archive",
        "offset",
        "problem",
        "record_id",
        "url",
        "date",
        "dedup_key",
    )
    record_index = materialize(
        records.select(sort_key.alias("order"), *index_columns), "arc_catalogue"
    )
    with scratch_scope():
        first_capture = F.min(
            struct("order", "archive", "offset", "record_id", "url", "date")
        )
        groups = record_index.dropna(subset="dedup_key").groupBy("dedup_key")
        groups = groups.agg(
            first_capture.alias("original"), count("*").alias("captures")
        )
        originals = groups.filter("captures > 1").drop("captures")
        # Fill null join keys to avoid skew, as they would all be shuffled to one task.
        records = records.withColumn("dedup_key", coalesce("dedup_key", "record_id"))
        records = records.filter(col("headers").isNotNull())
        records = join_with_prefilter(
            records, originals, "dedup_key", "left", "originals"
        )
        write_records(
            records.select(_serialize_warc_record().alias("record")),
            output_dir,
            ".warc.gz",
        )
    return record_index.select("archive", "offset", "problem").dropna(subset="problem")


def _digest(content: Column | str) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _record_id() -> Column:
    """Build a version 5 UUID from the archive and offset, so ids are stable across reruns."""
    name = concat_ws("#", "archive", "offset").cast("binary")
    digest = sha1(concat(lit(_UUID_NAMESPACE), name))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    urn_template = concat(lit("<urn:uuid:$1-$2-5$3-"), variant, lit("$4-$5>"))
    return regexp_replace(
        digest, lit("(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"), urn_template
    )


def _with_warc_metadata(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add WARC metadata columns, and a `dedup_key` for records eligible to become revisits."""
    url = col("headers")["URL"]
    arc_date = rpad(col("headers")["Archive-date"], 14, "0")
    iso_date = regexp_replace(
        arc_date, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    record_type = (
        when(url.startswith(ARC_DESCRIPTION_SCHEME), "warcinfo")
        .when(length("http_headers") > 0, "response")
        .otherwise("resource")
    )
    enriched = records.withColumns(
        {
            "record_id": _record_id(),
            "url": replace(replace(url, lit(" "), lit("%20")), lit("\r"), lit("%0D")),
            "date": when(
                iso_date.try_cast("timestamp").isNotNull(), iso_date
            ).otherwise(_UNKNOWN_DATE),
            "kind": record_type,
            "payload_digest": _digest("payload"),
        }
    )
    is_complete_capture = (col("kind") != "warcinfo") & col("problem").isNull()
    is_dedup_candidate = is_complete_capture & (length("payload") >= min_revisit_bytes)
    return enriched.withColumn(
        "dedup_key", when(is_dedup_candidate, col("payload_digest"))
    )


def _serialize_warc_record() -> Column:
    """Serialize a record with WARC metadata, as a revisit if `original` is a different record."""
    arc_headers = col("headers")
    record_type = col("kind")
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    block = when(is_revisit, col("http_headers")).otherwise(
        concat("http_headers", "payload")
    )
    is_capture = record_type != "warcinfo"
    has_ip_address = arc_headers["IP-address"].rlike("[.:]") & (
        arc_headers["IP-address"] != "0.0.0.0"
    )
    media_type = (
        when(record_type == "response", "application/http; msgtype=response")
        .when(arc_headers["Content-type"].contains("/"), arc_headers["Content-type"])
        .otherwise("application/octet-stream")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(record_type),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": when(is_capture, col("url")),
        "WARC-IP-Address": when(is_capture & has_ip_address, arc_headers["IP-address"]),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "WARC-Truncated": when(col("problem").isNotNull(), "unspecified"),
        "WARC-Payload-Digest": when(is_capture, col("payload_digest")),
        "WARC-Block-Digest": _digest(block),
        # Fields specific to ARC version 2 have no WARC equivalent, so use extension headers.
        **{
            f"ARC-{name}": nullif(arc_headers[name], lit("-"))
            for name in ARC_FIELDS[2]
            if name not in ARC_FIELDS[1]
        },
        "Content-Type": media_type,
        "Content-Length": length(block).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(b"\r\n\r\n"), block, lit(b"\r\n\r\n"))
