"""Write web pages to WARC files with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    substr,
    when,
)

from tillstar.llm.frames import ship_library_to_workers
from tillstar.llm.warc_source import WarcSource
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, scratch_scope

# Below this size, a revisit record would take more space than repeating the payload.
MIN_REVISIT_BYTES = 100

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DIGEST_LABEL = "sha256:"


def read_warc(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read the WARC records at ``path``. See ``WarcSource`` for the options.

    Call this separately for each filter. Spark 4.1 caches the predicates pushed down to a Python
    data source with its DataFrame, and would apply them to other queries on that DataFrame too.
    """
    _register_data_source(spark)
    options = {"partitionBytes": _partition_bytes(spark), **options}
    return spark.read.format("warc").options(**options).load(path)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append ``records``, with a subset of the ``read_warc`` columns, to a WARC directory."""
    _register_data_source(records.sparkSession)
    options = {"fileBytes": _partition_bytes(records.sparkSession), **options}
    records.write.format("warc").options(**options).mode("append").save(path)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``), with the UTF-8 HTML as payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID gets
    a response record and the others get revisit records that refer to it. Null HTML is written as
    empty, a null URL omits the target URI, and spaces, tabs and line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records, and a page with a null ID is always
    written as a response.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select("page_id", "url", payload.alias("payload"))
    hashed_pages = hashed_pages.withColumn("digest", sha2("payload", 256))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = col("page_id") > col("original")
    profile = create_map(lit("WARC-Profile"), lit(_IDENTICAL_PAYLOAD_PROFILE))
    http_head = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
    with scratch_scope():
        originals = materialize(
            hashed_pages.filter(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .filter(col("last") > col("original"))
            .drop("last")
        )
        records = lookup_join(hashed_pages, originals, "digest").select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _format_record_id(col("page_id")).alias("record_id"),
            lit(date).alias("date"),
            _escape_line_breaks(col("url")).alias("target_uri"),
            when(is_revisit, _format_record_id(col("original"))).alias("refers_to"),
            concat(lit(_DIGEST_LABEL), "digest").alias("payload_digest"),
            lit("application/http; msgtype=response").alias("content_type"),
            when(is_revisit, profile).alias("other_headers"),
            http_head.cast("binary").alias("http_head"),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
        write_warc(records, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """List the records written by ``archive_pages``, based on the bytes actually stored.

    Returns one row per record with ``page_id``, ``payload_bytes``, ``payload_digest`` (hex
    SHA-256), ``record_type`` and ``refers_to`` (a page ID). A revisit gets the payload size and
    digest of the response it references, or nulls if no response matches that ID and digest.
    """
    record_type = col("record_type")
    responses = materialize(
        read_warc(spark, path)
        .filter(record_type == "response")
        .select(
            _parse_page_id("record_id").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            record_type,
        )
    )
    header_digest = substr("payload_digest", lit(len(_DIGEST_LABEL) + 1))
    revisits = materialize(
        read_warc(spark, path, payloads=False)
        .filter(record_type == "revisit")
        .select(
            _parse_page_id("record_id").alias("page_id"),
            record_type,
            _parse_page_id("refers_to").alias("refers_to"),
            concat_ws(":", _parse_page_id("refers_to"), header_digest).alias(
                "response"
            ),
        )
    )
    payload_lookup = responses.select(
        concat_ws(":", "page_id", "payload_digest").alias("response"),
        "payload_bytes",
        "payload_digest",
    )
    resolved_revisits = lookup_join(
        revisits, payload_lookup.distinct(), "response"
    ).drop("response")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def _register_data_source(spark: SparkSession) -> None:
    ship_library_to_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _format_record_id(page_id: Column) -> Column:
    return concat_ws("", lit("<urn:page:"), page_id, lit(">"))


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _escape_line_breaks(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url
