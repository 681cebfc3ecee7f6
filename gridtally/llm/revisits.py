"""Restore the content of "not modified" WARC revisit records.

When a server responds with 304, a crawler stores a revisit record without a payload. The payload is
taken from the latest earlier full response for the same URL, provided the validators match. The
revisit's headers update the stored headers as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm import urls
from gridtally.llm.tables import steps, with_preceding_aggregates
from gridtally.llm.text import bind_once
from gridtally.operators.joins import salted_join
from gridtally.sources.workspace import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 response may update. Excludes headers that describe the stored payload bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def _get_header(headers_col: str, name: str) -> Column:
    return F.get(
        F.filter(headers_col, lambda header: F.lower(header["name"]) == name), 0
    )["value"]


def _revisit_outcome() -> Column:
    """Validate a revisit against its ``original``. ETag takes precedence over Last-Modified."""
    etag = _get_header("headers", "etag")
    original_etag = _get_header("original.headers", "etag")
    # A weak ETag also matches the strong ETag with the same value; a strong one only matches itself.
    etag_matches = (etag == original_etag) | (
        etag == F.concat(F.lit("W/"), original_etag)
    )
    last_modified_matches = _get_header("headers", "last-modified") == _get_header(
        "original.headers", "last-modified"
    )
    digest_matches = F.col("payload_digest") == F.col("original.payload_digest")
    record_id_matches = F.col("refers_to") == F.col("original.record_id")
    return (
        F.when(F.col("original").isNull(), "no_earlier_response")
        .when(~digest_matches, "digest_mismatch")
        .when(~etag_matches, "etag_mismatch")
        .when(
            ~F.coalesce(etag_matches, last_modified_matches), "last_modified_mismatch"
        )
        .when(
            digest_matches | etag_matches | last_modified_matches | record_id_matches,
            "resolved",
        )
        .otherwise("no_validator")
    )


def _merge_headers(updatable_headers: Collection[str]) -> Column:
    """Return the original headers that are not overridden, followed by the revisit's updates."""

    def apply_updates(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(F.filter("original.headers", is_retained), updates)

    names = [name.lower() for name in updatable_headers]
    return bind_once(
        F.filter("headers", lambda header: F.lower(header["name"]).isin(names)),
        apply_updates,
    )


def resolve_revisits(
    records: DataFrame, updatable_headers: Collection[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Resolve each not-modified revisit in ``records``, the output of ``read_warc``.

    Returns the revisit's ``record_id``, ``url``, ``canonical_url`` and ``date``; ``original_id``
    and ``original_date`` of the latest strictly earlier 200 response that is neither corrupt nor
    truncated; and an ``outcome``. If the outcome is ``resolved``, ``headers`` and ``payload`` hold
    the restored response. Otherwise both are null and the outcome is ``no_earlier_response``,
    ``digest_mismatch``, ``etag_mismatch``, ``last_modified_mismatch`` or ``no_validator``.

    Ties on date are broken by the highest record id. Records without a URL or date never match.
    Null headers and payloads are treated as empty. Duplicate revisits are preserved, and empty
    input produces an empty result. The as-of join excludes payloads and range-partitions the
    history of hot URLs; payloads of any size are then shuffled once.
    """
    warc_type = F.lower("warc_type")
    status = F.col("status")
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & F.col("intact")
        & F.col("truncated").isNull()
    )
    is_revisit = (warc_type == "revisit") & (
        F.col("profile").endswith(NOT_MODIFIED_PROFILE) | (status == 304)
    )
    visits = records.select(
        F.monotonically_increasing_id().alias("number"),
        F.when(is_full, True).when(is_revisit, False).alias("is_full"),
        "record_id",
        "url",
        urls.canonicalize_url("url").alias("canonical_url"),
        "date",
        "refers_to",
        "payload_digest",
        F.coalesce("headers", F.array()).alias("headers"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    )
    visits = materialize(visits.filter("is_full IS NOT NULL"))
    responses = visits.filter(
        "is_full AND canonical_url IS NOT NULL AND date IS NOT NULL"
    )
    revisits = visits.filter("NOT is_full").drop("payload")
    order_cols = ["date", "is_full", "number"]
    version = F.struct(
        "date", "record_id", F.xxhash64("headers", "payload_digest"), "number"
    )
    timeline = revisits.unionByName(
        responses.select("canonical_url", *order_cols, version.alias("latest")),
        allowMissingColumns=True,
    )
    with steps(records.sparkSession) as materializer:
        latest_agg = F.max, "latest"
        matched = with_preceding_aggregates(
            timeline, ["canonical_url"], order_cols, materializer, latest=latest_agg
        )
        matched = matched.filter("NOT is_full").withColumn(
            "latest", F.col("latest.number")
        )
        matched = materialize(matched)
    originals = responses.select(
        F.col("number").alias("latest"),
        F.struct("record_id", "date", "payload_digest", "headers", "payload").alias(
            "original"
        ),
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        salted_join(matched, originals, ["latest"], ["number"], "left")
        .withColumn("outcome", _revisit_outcome())
        .select(
            "record_id",
            "url",
            "canonical_url",
            "date",
            F.col("original.record_id").alias("original_id"),
            F.col("original.date").alias("original_date"),
            "outcome",
            F.when(is_resolved, _merge_headers(updatable_headers)).alias("headers"),
            F.when(is_resolved, F.col("original.payload")).alias("payload"),
        )
    )
