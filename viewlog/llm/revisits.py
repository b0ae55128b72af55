"""Give "not modified" captures of a web archive their content back.

A revisit record says that a page had not changed, and holds no body.  It is
joined with the latest earlier full response of the same canonical URL; where
their validators agree, it gets that body and the response's headers, updated
with those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers of a 304 answer that replace those of the stored response.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_\w+|ref|fbclid|gclid)"
CAPTURE_COLUMNS = ["record_id", "record_type", "url", "captured_at", "status", "headers", "body"]


def canonical_url(url: Column) -> Column:
    """One form for the spellings of an address: no scheme, ``www.``, default
    port, fragment, tracking parameters or final slash; host in lower case and
    parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.\-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    given = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike(rf"(?i)^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))


def plain_headers(headers: Column) -> Column:
    """Header names in lower case; of names that then clash, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_entries(F.array().cast("array<struct<key:string,value:string>>")))


def latest_responses(captures: DataFrame, slice_seconds: int) -> DataFrame:
    """``record_id`` of each revisit and ``source_id`` of the latest earlier full response.

    An address with many captures is divided by time: each slice is searched
    on its own, and only its latest response is passed on to later slices.
    """
    light = captures.select("record_id", "key", "time", "revisit", F.when(
        F.col("full"), F.struct("time", F.col("record_id").alias("source_id"))).alias("response"),
        F.floor(F.col("time") / (slice_seconds * 1_000_000)).alias("slice"))
    earlier = Window.partitionBy("key", "slice").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    within = light.withColumn("near", F.max("response").over(earlier)).where("revisit")
    slices = light.groupBy("key", "slice").agg(F.max("response").alias("latest"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("key", "slice", F.max("latest").over(before).alias("carried"))
    return (within.join(carried, ["key", "slice"])
            .select("record_id", F.coalesce("near", "carried")["source_id"].alias("source_id")))


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Resolve every revisit among ``captures``.

    ``captures`` has ``record_id`` (unique), ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at``, ``status``, ``headers`` (a map) and
    ``body``; other columns are ignored.  A full response has status 200 and a
    body.  Returns a row per revisit: ``record_id``, ``url``, ``captured_at``,
    ``source_id``, ``outcome``, ``headers`` and ``body``.

    The outcome is ``resolved`` when entity tags agree (weak ones count) or,
    where either side lacks one, modification dates agree; ``unchecked`` when
    no validator is on both sides, with content as if resolved; ``changed``
    when they differ; ``missing`` without an earlier response.  The last two
    have no body and keep their own headers.  A capture without URL or time
    matches nothing; of responses at one time, the largest id counts.
    """
    captures = captures.select(*CAPTURE_COLUMNS).withColumns({
        "key": canonical_url(F.col("url")), "time": F.unix_micros(F.col("captured_at").cast("timestamp")),
        "headers": plain_headers(F.col("headers")), "revisit": F.col("record_type").eqNullSafe("revisit"),
        "full": F.coalesce((F.col("record_type") == "response") & (F.col("status") == 200), F.lit(False))
        & F.col("body").isNotNull()})
    placed = captures.where("key is not null and time is not null")
    found = latest_responses(placed, slice_seconds).where("source_id is not null")
    responses = placed.where("full").select(F.col("record_id").alias("source_id"), F.col("headers").alias("old"),
                                            F.col("body").alias("old_body"))
    joined = (captures.where("revisit").select("record_id", "url", "captured_at", "headers")
              .join(found, "record_id", "left").join(responses, "source_id", "left"))

    def agree(name: str) -> Column:
        value = lambda headers: F.regexp_replace(F.trim(F.get(F.filter(F.map_entries(headers), lambda e: e["key"] == name),
                                                              F.lit(0))["value"]), "^W/", "")
        return value("headers") == value("old")

    same = F.coalesce(agree("etag"), agree("last-modified"))
    outcome = (F.when(F.col("source_id").isNull(), "missing").when(same.isNull(), "unchecked")
               .when(same, "resolved").otherwise("changed"))
    updates = F.map_filter("headers", lambda name, _: name.isin(UPDATED))
    merged = F.map_zip_with("old", updates, lambda _, old, new: F.coalesce(new, old))
    whole = F.col("outcome").isin("resolved", "unchecked")
    return (joined.withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at", "source_id", "outcome",
                    F.when(whole, merged).otherwise(F.col("headers")).alias("headers"),
                    F.when(whole, F.col("old_body")).alias("body")))
