"""Approximate reports: bounded-memory sketches with stated error.

* distinct links per room: a HyperLogLog sketch per room (DataSketches HLL,
  ``lgConfigK`` 14, relative standard error about 0.8%); it stays in exact
  coupon mode for small rooms.
* quantiles of shares per link: ``percentile_approx`` with accuracy 10,000
  (rank error 1e-4); the maximum is exact.
* top sites: a frequent-items sketch, which tracks ``TRACKED_HOSTS`` hosts whatever
  their number; counts are off by less than 0.1 % of all messages with a link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.operators.messages import _rank_small, distinct_messages, host_messages, link_share_counts

HLL_LG_K = 14
TRACKED_HOSTS = 10_000
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_room_link_reach(chat: DataFrame) -> DataFrame:
    msgs = distinct_messages(chat).where(F.col("link").isNotNull())
    return msgs.groupBy("room_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("link", HLL_LG_K)).cast("bigint").alias("links_est")
    )


def approx_share_quantiles(chat: DataFrame) -> DataFrame:
    counts = link_share_counts(chat)
    agg = counts.agg(
        F.percentile_approx("messages", QUANTILES, QUANTILE_ACCURACY).alias("qs"),
        F.max("messages").alias("mx"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES + [1.0]]).alias("q"),
                         F.concat(F.col("qs"), F.array("mx")).alias("value"))
    return agg.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("bigint").alias("value")
    ).where(F.col("value").isNotNull())


def approx_top_domains(chat: DataFrame, k: int = 20) -> DataFrame:
    items = host_messages(chat).agg(F.expr(f"approx_top_k(host, {k:d}, {TRACKED_HOSTS})").alias("t"))
    top = items.select(F.inline("t")).select(F.col("item").alias("host"), F.col("count").alias("messages_est"))
    return _rank_small(top, [F.col("messages_est").desc(), F.col("host").asc()]).select("rank", "host", "messages_est")
