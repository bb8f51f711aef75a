"""Crawl records: answers "not modified" resolved to the response that they refer to.

A crawler that asks for a page again may get a 304 answer without a body.  Its content is that
of the latest earlier full response for the same canonical URL, provided that the validators agree.
The headers that a 304 answer may renew replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spokewise.session import stored

# Headers of a 304 answer that describe the body it doesn't have; the stored ones stay.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "trailer")
TRACKING = r"(?:utm_\w+|fbclid|gclid)"     # not ref, which selects the content on code hosts
SPAN_SECONDS = 30 * 86_400      # records of a URL are searched span by span


def canonical_url(url: Column) -> Column:
    """One spelling per page: host in lower case, no scheme, www., default port, fragment, tracking
    parameters or closing slash; parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i)https?://(?:www\.)?", "")
    place, query = F.substring_index(bare, "?", 1), F.when(F.contains(bare, F.lit("?")), F.regexp_extract(bare, r"\?(.*)$", 1))
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, r"^[^/]*(.*)$", 1), r"/+$", "")
    kept = F.array_sort(F.filter(F.split(F.coalesce(query, F.lit("")), "&"),
                                 lambda p: (p != "") & ~p.rlike(rf"^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def latest_earlier(records: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the last value that is not NULL among earlier records of the same page.

    Each page's records (page, at, record_id) are searched within spans of time first.  Where a
    span has nothing earlier, the last value of the spans before it counts.  No task therefore needs
    all records of a page that was crawled very often.
    """
    records = records.withColumn("_span", F.floor(F.unix_timestamp("at") / SPAN_SECONDS)).withColumn("_value", value)
    within = W.partitionBy("page", "_span").orderBy("at", "record_id").rowsBetween(W.unboundedPreceding, -1)
    before = W.partitionBy("page").orderBy("_span").rowsBetween(W.unboundedPreceding, -1)
    spans = (records.groupBy("page", "_span")
             .agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("at", "record_id"))).alias("_last"))
             .select("page", "_span", F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    return (records.withColumn(name, F.last("_value", ignorenulls=True).over(within))
            .join(spans, ["page", "_span"], "left")
            .withColumn(name, F.coalesce(name, "_carried")).drop("_span", "_value", "_carried"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every 304 answer among ``records`` with the response it stands for.

    ``records`` holds record_id, url, fetched_at, status, headers (lower-case names) and payload.  Returns
    record_id, url, fetched_at, outcome, response_id, headers and payload.  The outcome is

    * resolved: the response's payload, with the headers merged;
    * changed: the latest earlier response has another ETag, or without ETags another Last-Modified;
    * no response: there is no earlier full response for the page.

    Only a resolved answer has a payload; the others keep their own headers.  Full responses have
    status 200.  Those fetched at the same time are ordered by record_id.  Answers without a URL or a time
    find no response, and other statuses are ignored.  Repeated rows are resolved each.
    """
    records = records.select("record_id", "url", F.col("fetched_at").alias("at"), "status", "payload",
                             F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    light = (records.where("status IN (200, 304)").drop("payload").withColumn("page", canonical_url(F.col("url"))))
    usable = F.col("page").isNotNull() & F.col("at").isNotNull()
    response = F.when(F.col("status") == 200, F.struct("record_id", "headers"))
    found = latest_earlier(light.where(usable), response, "response").where("status = 304")
    lost = light.where(~usable & (F.col("status") == 304)).withColumn("response", F.lit(None).cast(found.schema["response"].dataType))

    own, earlier = F.col("headers"), F.col("response.headers")
    agree = F.when(own["etag"].isNotNull() & earlier["etag"].isNotNull(), F.ltrim(own["etag"], F.lit("W/")) == F.ltrim(earlier["etag"], F.lit("W/"))
                   ).otherwise(F.coalesce(own["last-modified"] == earlier["last-modified"], F.lit(True)))
    renewed = F.map_filter(own, lambda name, _: ~name.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter(earlier, lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    answers = found.select(*lost.columns).union(lost).withColumn(
        "outcome", F.when(F.col("response").isNull(), "no response").when(agree, "resolved").otherwise("changed"))
    answers = answers.select("record_id", "url", F.col("at").alias("fetched_at"), "outcome",
                             F.col("response.record_id").alias("response_id"),
                             F.when(F.col("outcome") == "resolved", merged).otherwise(own).alias("headers"))
    # As a table of its own, it lets Spark split the answers that refer to a very common response.
    bodies = stored(records.where("status = 200").groupBy(F.col("record_id").alias("response_id"))
                    .agg(F.max("payload").alias("payload")), "responses")
    return (answers.join(bodies, "response_id", "left")
            .select("record_id", "url", "fetched_at", "outcome", "response_id", "headers",
                    F.when(F.col("outcome") == "resolved", F.col("payload")).alias("payload")))
