"""Page snapshots: which fetches worked, their text, and link resolution.

Resolution joins candidate urls with working urls only; the HTML joins back by
url afterwards, so shuffles carry urls, not pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions import links as LK
from linkwatch.functions.pages import page_text_of
from linkwatch.operators.watch import candidates, fallback_text


def is_working() -> F.Column:
    return F.col("status").between(1, 399) & F.col("html").isNotNull() & (F.col("html") != F.lit(""))


def working_pages(pages: DataFrame) -> DataFrame:
    return pages.where(is_working()).select("url", "html")


def page_texts(pages: DataFrame) -> DataFrame:
    return working_pages(pages).select("url", page_text_of("html").alias("text"))


def domain_reachability(pages: DataFrame) -> DataFrame:
    return (
        pages.select(LK.host(F.col("url")).alias("host"), is_working().alias("w"), "status")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if("w").alias("working"),
            F.count_if(F.col("status") == 404).alias("not_found"),
            F.count_if(F.col("status") == 0).alias("no_answer"),
        )
        .withColumn("share", F.col("working") / F.col("pages"))
    )


def resolved_links(watch: DataFrame, pages: DataFrame) -> DataFrame:
    """First candidate of each row that has a working page; null when none.

    Exploded ``(id, pos, url)`` rows (one row with a null url for a row without
    candidates) left-join the working urls on url; a url shared by many rows is
    split by AQE's skew join. ``min_by`` per id then keeps the first hit, with
    map-side partial aggregation, and yields every id once, so no join back to
    the watch table is needed.
    """
    cands = watch.select("id", F.posexplode_outer(candidates()).alias("p", "url"))
    ok_urls = pages.where(is_working()).select("url", F.lit(True).alias("_ok"))
    hits = cands.join(ok_urls, "url", "left")
    return hits.groupBy("id").agg(F.min_by(F.col("url"), F.when(F.col("_ok"), F.col("p"))).alias("url"))


def dead_link_rows(watch: DataFrame, pages: DataFrame) -> DataFrame:
    rows = watch.select("id", candidates().alias("c"), fallback_text().alias("t")).where(F.size("c") > 0)
    res = resolved_links(watch, pages)
    return rows.join(res, "id").where(F.col("url").isNull()).select(
        "id",
        F.get(F.col("c"), 0).alias("first_link"),
        F.size("c").cast("int").alias("tried"),
        (F.col("t") != F.lit("")).alias("has_text"),
    )


def newest_fetches(fetches: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest fetch of each url, one row each, where it is newer than the stored snapshot.

    Of equal times the fetch wins, unless both hold the same. The latest times are
    found on narrow rows; only pages that go into the snapshots are moved.
    """
    content = lambda: F.xxhash64("status", "html")
    latest = fetches.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    old = stored.select("url", F.col("fetched_at").alias("old_at"), content().alias("old_content"))
    due = latest.join(old, "url", "left").where("old_at is null or fetched_at >= old_at")
    rows = fetches.join(due, ["url", "fetched_at"]).where(F.col("old_at").isNull() | (F.col("fetched_at") > F.col("old_at")) | (content() != F.col("old_content")))
    return rows.select("url", "status", "html", "fetched_at").dropDuplicates(["url"])


def changed_links(watch: DataFrame, stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The watch rows whose first working link changes when ``newest`` replaces stored snapshots.

    Only rows with a candidate that starts or stops working are resolved again.
    """
    before = stored.select("url", is_working().alias("before"))
    turned = newest.select("url", is_working().alias("after")).join(before, "url", "left").where(
        F.col("after") != F.coalesce("before", F.lit(False))
    ).select("url", "after")
    tried = watch.select("id", F.posexplode(candidates()).alias("p", "url"))
    rows = tried.join(tried.join(turned, "url", "left_semi").select("id").distinct(), "id", "left_semi")
    states = rows.join(before, "url", "left").join(turned, "url", "left")
    first = states.groupBy("id").agg(
        F.min_by("url", F.when(F.col("before"), F.col("p"))).alias("old_url"),
        F.min_by("url", F.when(F.coalesce("after", "before"), F.col("p"))).alias("new_url"),
    )
    change = F.when(F.col("new_url").isNull(), "lost").when(F.col("old_url").isNull(), "found").otherwise("replaced")
    return first.where(~F.col("old_url").eqNullSafe(F.col("new_url"))).select("id", "old_url", "new_url", change.alias("change"))


def missing_pages(todo: DataFrame, pages: DataFrame) -> DataFrame:
    """Urls without any stored fetch that rows would try before their first working page: ``url, rows, turn``.

    ``turn`` is the smallest place of the url among the missing ones of a row.
    """
    known = pages.select("url", is_working().alias("works"))
    tried = todo.select("id", F.posexplode(candidates()).alias("p", "url")).join(known, "url", "left")
    per_row = tried.groupBy("id").agg(
        F.min(F.when(F.col("works"), F.col("p"))).alias("reached"),
        F.array_sort(F.collect_list(F.when(F.col("works").isNull(), F.struct("p", "url")))).alias("missing"),
    )
    needed = F.filter("missing", lambda m: F.col("reached").isNull() | (m["p"] < F.col("reached")))
    urls = per_row.select(F.posexplode(needed).alias("place", "m"))
    return urls.groupBy(F.col("m.url").alias("url")).agg(F.count("*").alias("rows"), (F.min("place") + 1).alias("turn"))
