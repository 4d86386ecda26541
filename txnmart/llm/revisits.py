"""Resolve "not modified" revisit records in web archives to their original responses.

A revisit record contains only the headers of a 304 response. Its payload comes from the latest prior full response for
the same canonical URL, provided that their validators match, and its headers are the stored headers updated with those
of the 304. This follows the WARC standard (ISO 28500) and HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join is a running maximum over a timeline of URLs, dates and ids that is split into evenly sized partitions,
so it tolerates any skew by URL. Payloads are shuffled only once, for the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from txnmart.llm.frames import (
    let_bind,
    deduplicate_by_key,
    materialize_and_free_shuffles,
)
from txnmart.operators.joins import lookup_join
from txnmart.operators.ordered import aggregate_preceding_rows, running_max

# Query parameters used only to track traffic sources.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"
# Headers that a 304 must not update, because they describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = r"(?s)^[\s<]*+([A-Za-z][A-Za-z0-9+.-]*+)://(?:[^/?#]*@)?([^/?#\s>]*+)([^?#>]*+)\??([^#>]*+)"


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it does not start with a scheme and ``://``.

    The scheme and host are lowercased and an empty path becomes ``/``. User info, the default port, the fragment and
    tracking parameters are removed, and the remaining query parameters are sorted.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(origin, r"^(http://.*):80\z|^(https://.*):443\z", "$1$2")
    params = F.filter(
        split(rtrim(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    base_url = concat(origin, regexp_replace(rtrim(path), r"^\z", "/"))
    sorted_query = nullif(concat_ws("&", sort_array(params)), lit(""))
    return when(scheme != "", concat_ws("?", base_url, sorted_query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit record with the not-modified profile, returning one row per record, including duplicates.

    ``records`` has ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and ``truncated`` from the
    WARC header, ``http_head`` (the status line and header lines) and ``payload``. A *full response* has an id, status
    200 and a payload, and is not truncated. Full responses are deduplicated by id, and ties on date are broken by the
    highest id. Only responses dated strictly before the revisit can match.

    Returns ``record_id``, the canonical ``url``, ``warc_date``, ``original_id``, ``original_date`` and ``outcome``:

    - 'resolved', with the merged ``headers`` as (lowercase name, value) pairs and the original's ``payload``;
    - 'no_response', if there is no prior full response, or the URL or date is missing;
    - 'validator_mismatch', if the ETags differ or, when they cannot be compared, the Last-Modified dates differ;
    - 'unverifiable', if validators are present but the two records have no validator type in common.
    """
    record_type = lower(trim("warc_type"))
    is_revisit = (record_type == "revisit") & rtrim("profile").endswith(
        "/server-not-modified"
    )
    is_full_response = (
        (record_type == "response")
        & col("http_head").rlike(r"^HTTP/\S+ +200\b")
        & isnull("truncated")
    )
    responses = records.filter(is_full_response & isnotnull("payload")).select(
        col("record_id").alias("original_id"),
        struct("warc_date", "target_uri", "http_head", "payload").alias("response"),
    )
    responses = deduplicate_by_key(responses, "original_id", "response")
    matched = _match_latest_prior_response(records.filter(is_revisit), responses)

    stored_responses = responses.select(
        "original_id",
        col("response.http_head").alias("stored_head"),
        "response.payload",
    )
    joined = lookup_join(matched, stored_responses, ["original_id"])
    joined = joined.select(
        "*",
        inline(
            array(
                struct(
                    _parse_headers("http_head", "fresh"),
                    _parse_headers("stored_head", "old"),
                )
            )
        ),
    )
    revisit_headers = col("fresh")
    stored_headers = col("old")
    validated = joined.withColumn(
        "outcome",
        when(isnull("original_id"), "no_response").otherwise(
            _check_validators(revisit_headers, stored_headers)
        ),
    )
    is_resolved = col("outcome") == "resolved"
    return validated.select(
        *("record_id", "url", "warc_date", "original_id", "original_date", "outcome"),
        when(is_resolved, _merge_headers(revisit_headers, stored_headers)).alias(
            "headers"
        ),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _match_latest_prior_response(
    revisits: DataFrame, responses: DataFrame
) -> DataFrame:
    """As-of join each revisit to the ``original_id`` and ``original_date`` of the latest prior response for its URL."""
    revisit_events = revisits.select(
        "record_id",
        canonicalize_url("target_uri").alias("url"),
        "warc_date",
        "http_head",
    )
    response_events = responses.select(
        canonicalize_url("response.target_uri").alias("url"),
        "response.warc_date",
        "original_id",
    )
    timeline = materialize_and_free_shuffles(
        revisit_events.unionByName(response_events, allowMissingColumns=True)
    )

    # Revisits have a null original_id, so they sort before responses with the same date.
    is_candidate = isnotnull("original_id") & isnotnull("url") & isnotnull("warc_date")
    latest = running_max(
        when(
            is_candidate, struct(col("warc_date").alias("original_date"), "original_id")
        )
    )
    with_latest = aggregate_preceding_rows(
        timeline, ["url"], ["warc_date", "original_id", "record_id"], latest=latest
    )
    return materialize_and_free_shuffles(
        with_latest.filter(isnull("original_id")).select(
            "record_id", "url", "warc_date", "http_head", "latest.*"
        )
    )


def _parse_headers(head_col: str, output_col: str) -> Column:
    """Parse the HTTP header fields in order, unfolding continuation lines and skipping lines that are not fields."""

    def parse_field(line: Column) -> Column:
        value = btrim(split(line, ":", 2)[1], lit(" \t"))
        return struct(
            lower(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    unfolded = regexp_replace(coalesce(head_col, lit("")), r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]++:[^\r\n]*+)"), 1), parse_field
    ).alias(output_col)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]


def _check_validators(revisit_headers: Column, stored_headers: Column) -> Column:
    """Return the validation outcome. A strong ETag in the 304 must match exactly; a weak one matches either form."""
    revisit_etag, stored_etag = (
        get(_get_header_values(headers, "etag"), 0)
        for headers in (revisit_headers, stored_headers)
    )
    revisit_modified, stored_modified = (
        get(_get_header_values(headers, "last-modified"), 0)
        for headers in (revisit_headers, stored_headers)
    )
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == concat(lit("W/"), stored_etag)
    )
    has_no_validators = isnull(
        coalesce(revisit_etag, stored_etag, revisit_modified, stored_modified)
    )
    validators_match = coalesce(
        etags_match, revisit_modified == stored_modified, when(has_no_validators, True)
    )
    return let_bind(
        validators_match,
        lambda is_match: when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverifiable"),
    )


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    """Upsert the 304's updatable headers into the stored headers, replacing all stored headers of the same name."""

    def get_updatable_headers(hop_by_hop: Column) -> Column:
        excluded_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop)
        return F.filter(
            revisit_headers,
            lambda header: ~array_contains(excluded_names, header["name"]),
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                stored_headers,
                lambda header: ~array_contains(updates["name"], header["name"]),
            ),
            updates,
        )

    connection_options = split(
        lower(concat_ws(",", _get_header_values(revisit_headers, "connection"))),
        r"\s*,\s*",
    )
    return let_bind(let_bind(connection_options, get_updatable_headers), apply_updates)
