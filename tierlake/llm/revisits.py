"""Resolve "server not modified" revisit records in web archives.

A crawler stores no payload for a 304 response. The page content comes from the latest prior full
response for the same URL, provided that the validators match, and the 304 headers override the
stored headers (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    bool_or,
    char,
    coalesce,
    col,
    concat,
    conv,
    explode,
    floor,
    get,
    isnull,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    unix_seconds,
    upper,
    when,
)

from tierlake.llm.steps import stored_steps
from tierlake.operators.scans import max_before, scan
from tierlake.operators.skew import HOT_KEY_ROW_THRESHOLD, has_hot_key
from tierlake.sources.scratch import materialize

# Query parameters that track the traffic source and don't identify the page.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

# Payload metadata and hop-by-hop headers. A 304 doesn't override them.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

_URL_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]*)([^?#]*)\??([^#]*)"
_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"
_CAPTURE_COLUMNS = ("record_id", "target_uri", "url", "captured_at")
_CONTENT_COLUMNS = ("status", "headers", "payload_bytes", "payload_sha256")
_BLOCK_SECONDS = 60
_NUM_SALT_BUCKETS = 64


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, leaving non-URL values unchanged.

    Scheme and host are lower-cased, escapes and dot segments are normalised (RFC 3986, section
    6.2.2), an empty path becomes ``/``, and query parameters are sorted. The fragment, default
    port and tracking parameters are removed.
    """
    origin, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    canonical_origin = regexp_replace(
        lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    base_url = concat(canonical_origin, _remove_dot_segments(_normalise_escapes(path)))
    params = split(_normalise_escapes(query), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS)
    )
    query_string = regexp_replace(
        array_join(sort_array(filtered_params), "&"), "^(?=.)", "?"
    )
    return when(url.rlike(_URL_PATTERN), concat(base_url, query_string)).otherwise(url)


def _normalise_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalise_part(part: Column) -> Column:
        escape = upper(substring(part, 1, 3))
        character = char(conv(substring(part, 2, 2), 16, 10).cast("int"))
        normalised = when(character.rlike(_UNRESERVED_PATTERN), character).otherwise(
            escape
        )
        return when(
            part.rlike(f"^{_ESCAPE_PATTERN}"), overlay(part, normalised, 1, 3)
        ).otherwise(part)

    return array_join(
        transform(split(text, f"(?={_ESCAPE_PATTERN})"), normalise_part), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments. The path must be empty or start with a slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    terminated_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def resolve_revisits(
    records: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Match each not-modified revisit in the parsed ``records`` to its original response.

    The original is the latest full 200 response strictly before the revisit with the same canonical
    ``url``. Timestamp ties are broken by the highest record id. The ``outcome`` is

    - ``resolved`` if the ETags match or, when either is missing, the Last-Modified values match;
    - ``unvalidated`` if they have no validator in common, so the match relies on capture order;
    - ``validator_mismatch``, ``no_earlier_response``, or ``invalid`` (null URL or timestamp).

    The first two outcomes inherit the response's ``original_id``, ``status``, ``payload_bytes`` and
    ``payload_sha256`` and the merged ``headers``; these are null otherwise. Responses without an
    id can't be referenced and are ignored. Records are deduplicated and payloads aren't shuffled.
    URLs with more than ``hot_key_threshold`` captures are partitioned by minute to limit skew.
    """
    with stored_steps(records.sparkSession) as store:
        captures = store(_select_captures(records))
        revisits = (
            captures.filter("is_revisit")
            .select(*_CAPTURE_COLUMNS, "headers")
            .distinct()
        )
        latest_response = F.max(struct("captured_at", *_CONTENT_COLUMNS)).alias(
            "stored"
        )
        responses = (
            captures.filter("not is_revisit").groupBy("record_id").agg(latest_response)
        )
        # With a fresh shuffle on both sides, Spark can split a skewed join key across tasks.
        candidates = store(responses).withColumnRenamed("record_id", "candidate_id")
        matched = revisits.join(
            _find_latest_prior_response(captures, hot_key_threshold),
            ["url", "captured_at"],
            "left",
        )
        return materialize(
            _with_outcomes(matched.join(candidates, "candidate_id", "left"))
        )


def with_payloads(
    resolved: DataFrame,
    records: DataFrame,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add the original ``payload`` to each resolved revisit, or null if it is unresolved.

    Payloads are joined on their digest and shuffled once. Digests referenced by more than
    ``hot_key_threshold`` revisits are salted to spread those revisits across tasks.
    """
    join_keys = ["payload_sha256", "salt"]
    is_unresolved = isnull("payload_sha256")
    with_digest = resolved.filter(~is_unresolved)
    num_salts = when(
        has_hot_key(with_digest, "payload_sha256", hot_key_threshold), _NUM_SALT_BUCKETS
    ).otherwise(1)
    payloads = (
        records.filter(col("status") == 200)
        .select(
            "payload_sha256",
            "payload",
            explode(sequence(lit(1), num_salts)).alias("salt"),
        )
        .dropDuplicates(join_keys)
    )
    # Using the same salt type on both sides lets the join reuse the payloads' partitioning.
    salted = with_digest.withColumn(
        "salt", pmod(F.hash("record_id", "captured_at"), num_salts) + 1
    )
    joined = salted.join(payloads, join_keys, "left").select(
        *resolved.columns, "payload"
    )
    return joined.unionByName(resolved.filter(is_unresolved), allowMissingColumns=True)


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, dropping their payloads."""
    is_full_response = (col("record_type") == "response") & (col("status") == 200)
    is_full_response &= (
        ~col("is_partial").eqNullSafe(True) & col("record_id").isNotNull()
    )
    is_revisit = col("record_type") == "revisit"
    return (
        records.filter(
            is_full_response
            | is_revisit & col("profile").endswith("/server-not-modified")
        )
        .withColumns(
            {"url": canonicalise_url(col("target_uri")), "is_revisit": is_revisit}
        )
        .withColumn("headers", coalesce("headers", array()))
        .select(*_CAPTURE_COLUMNS, "is_revisit", *_CONTENT_COLUMNS)
    )


def _with_outcomes(matched: DataFrame) -> DataFrame:
    """Add each revisit's outcome and the columns inherited from its ``stored`` response."""
    revisit_headers = col("headers")
    stored_headers = col("stored.headers")
    outcome = (
        when(isnull("url") | isnull("captured_at"), "invalid")
        .when(isnull("candidate_id"), "no_earlier_response")
        .when(isnull("agrees"), "unvalidated")
        .when(col("agrees"), "resolved")
        .otherwise("validator_mismatch")
    )
    inherited_columns = {
        "original_id": col("candidate_id"),
        "original_at": col("stored.captured_at"),
        **{name: col("stored")[name] for name in _CONTENT_COLUMNS},
        "headers": _merge_headers(stored_headers, revisit_headers),
    }
    is_usable = col("outcome").isin("resolved", "unvalidated")
    return (
        matched.withColumn("agrees", _validators_match(stored_headers, revisit_headers))
        .withColumn("outcome", outcome)
        .select(
            *_CAPTURE_COLUMNS,
            "outcome",
            *(
                when(is_usable, value).alias(name)
                for name, value in inherited_columns.items()
            ),
        )
    )


def _find_latest_prior_response(
    captures: DataFrame, hot_key_threshold: int
) -> DataFrame:
    """As-of join each revisit's URL and timestamp to the latest prior response (``candidate_id``)."""
    timeline = (
        captures.dropna(subset=["url", "captured_at"])
        .groupBy("url", "captured_at")
        .agg(
            F.max(when(~col("is_revisit"), col("record_id"))).alias("response_id"),
            bool_or("is_revisit").alias("has_revisit"),
        )
    )
    response = when(
        col("response_id").isNotNull(), struct("captured_at", "response_id")
    )
    return (
        scan(
            timeline,
            ["url"],
            ["captured_at"],
            floor(unix_seconds("captured_at") / _BLOCK_SECONDS),
            only_if=has_hot_key(captures, "url", hot_key_threshold),
            earlier=max_before(response),
        )
        .filter("has_revisit")
        .select("url", "captured_at", col("earlier.response_id").alias("candidate_id"))
    )


def _get_header(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Compare validators; null if none are comparable. A weak 304 ETag also matches its strong form."""
    stored_etag = _get_header(stored_headers, "etag")
    revisit_etag = _get_header(revisit_headers, "etag")
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == concat(lit("W/"), stored_etag)
    )
    dates_match = _get_header(revisit_headers, "last-modified") == _get_header(
        stored_headers, "last-modified"
    )
    return coalesce(etags_match, dates_match)


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that aren't overridden, followed by the allowed 304 headers."""
    connection = lower(coalesce(_get_header(revisit_headers, "connection"), lit("")))
    protected_names = concat(
        lit(list(PROTECTED_HEADERS)), split(connection, r"\s*,\s*")
    )
    overrides = F.filter(
        revisit_headers, lambda header: ~array_contains(protected_names, header["name"])
    )
    retained = F.filter(
        stored_headers,
        lambda header: ~array_contains(overrides["name"], header["name"]),
    )
    return concat(retained, overrides)
