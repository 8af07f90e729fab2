"""Writing and indexing WARC archives of web pages, with duplicate payloads stored as revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from tidewire.llm.frames import stored
from tidewire.llm.warc_records import BLANK_LINE
from tidewire.workspace import broadcast_if_small, resolve_hadoop_path, materialize

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = r"[\x00-\x20\x7F]"


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one WARC/1.1 record per (``page_id``, ``url``, ``html``) row to a new directory, one file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response and
    the others become revisits with no payload. Null ids sort last and the URL breaks ties; rows equal in all three
    columns produce identical records. A null ``html`` is written as empty and a null ``url`` as ``about:blank``.
    Spaces and control characters in URLs are percent-encoded. Other columns are ignored.

    Spark's text writer stores the records byte for byte and commits the files, so a failed task leaves no partial
    output. The files are renamed to ``.warc`` once all of them are committed.
    """
    html = coalesce("html", lit(""))
    pages = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        html.alias("html"),
        sha2(html, 256).alias("digest"),
    )
    capture_key = struct(col("page_id").isNull().alias("last"), "page_id", "uri")
    by_digest = pages.where(octet_length("html") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min(capture_key).alias("original"), count("*").alias("n")
    ).where(col("n") > 1)
    pages = pages.join(broadcast_if_small(duplicates.drop("n")), "digest", "left")

    original = col("original")
    is_revisit = coalesce(original != capture_key, lit(False))
    http_header = format_string(_HTTP_HEADER, octet_length("html"))
    body = when(is_revisit, "").otherwise(col("html"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture_key),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    record = concat_ws(
        "\r\n", lit("WARC/1.1"), *lines, lit(""), concat(http_header, body)
    )
    pages.select(record).write.text(
        path, compression="none", lineSep=BLANK_LINE.decode()
    )
    _rename_to_warc(pages.sparkSession, path)


@stored
def index_pages(records: DataFrame) -> DataFrame:
    """Map each response and revisit record from ``read_archives`` to its page and payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a revisit's original
    page), and the ``file`` and ``offset`` of the record containing the payload. Size and digest are computed from
    the bytes read. They are null for a revisit whose response is missing from ``records``.
    """
    headers = col("headers")
    records = records.select(
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias("holder"),
        struct(
            "file",
            "offset",
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        ).alias("payload"),
    )
    records = materialize(records)
    responses = records.where(col("record_type") == "response")
    originals = responses.groupBy("holder").agg(
        F.min("payload").alias("payload"), F.min("page_id").alias("refers_to")
    )
    revisits = records.where(col("record_type") == "revisit").drop("payload")
    pages = responses.unionByName(
        revisits.join(materialize(originals), "holder", "left"),
        allowMissingColumns=True,
    )
    pages = pages.select("*", "payload.*")
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def _rename_to_warc(spark: SparkSession, directory: str) -> None:
    """Rename output files to ``.warc``. Archive tools rely on the extension, but Spark only writes ``.txt``."""
    hadoop_path, file_system = resolve_hadoop_path(spark, directory)
    for source_path in (
        status.getPath() for status in file_system.listStatus(hadoop_path)
    ):
        if (name := source_path.getName()).endswith(".txt"):
            target_path, _ = resolve_hadoop_path(
                spark, f"{directory}/{name.removesuffix('.txt')}.warc"
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(f"Could not rename {name} in {directory}")


def _target_uri() -> Column:
    def escape(character: Column) -> Column:
        encoded = concat(lit("%"), F.hex(character.cast("binary")))
        return when(character.rlike(_UNSAFE_IN_URI), encoded).otherwise(character)

    escaped = array_join(transform(split("url", ""), escape), "")
    return when(col("url").rlike(_UNSAFE_IN_URI), escaped).otherwise(
        coalesce("url", lit("about:blank"))
    )


def _record_id(capture_key: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's record id without a lookup."""
    hex_digest = md5(
        concat_ws(
            " ", "digest", capture_key["uri"], capture_key["page_id"].cast("string")
        )
    )
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
