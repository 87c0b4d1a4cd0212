"""How long links take from chat to the watch table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions.times import epoch_instant, paris_minute
from linkwatch.operators.messages import link_share_counts
from linkwatch.operators.sequence import with_sequence

MICROS_PER_DAY = 86_400_000_000


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median`` of the non-null values; of an even number, the mean of the two middle ones.

    All values are numbered in order of group and value over range partitions, so a
    group of any size is spread over tasks and only its middle values are fetched.
    """
    numbered = with_sequence(values.where(F.col(value).isNotNull()).select(group, value), [group, value], "n")
    ends = numbered.groupBy(group).agg(F.min("n").alias("first"), F.max("n").alias("last"))
    middle = ends.select(group, F.explode(F.array(F.expr("(first + last) div 2"), F.expr("(first + last + 1) div 2"))).alias("n"))
    return numbered.join(middle, [group, "n"]).groupBy(group).agg(F.avg(value).alias("median"))


def link_intake_lag(chat: DataFrame, watch: DataFrame, added: DataFrame) -> DataFrame:
    """Per month of a link's first share: links, those that got a watch row, and their median days until then.

    A link's row is the one added first. Links added before their first share did
    not come from chat and are left out.
    """
    rows = watch.select("id", F.col("Lien_article").alias("link")).join(added.where("added_at is not null"), "id")
    since = F.unix_micros("added_at") - F.unix_micros(epoch_instant(F.col("first_ts")))
    links = link_share_counts(chat).join(rows.groupBy("link").agg(F.min("added_at").alias("added_at")), "link", "left").select(
        F.substring(paris_minute(F.col("first_ts")), 1, 7).alias("month"), since.alias("lag")
    ).where("lag is null or lag >= 0")
    counts = links.groupBy("month").agg(F.count("*").alias("links"), F.count("lag").alias("curated"))
    return counts.join(exact_medians(links, "month", "lag"), "month", "left").select(
        "month", "links", "curated", (F.col("median") / MICROS_PER_DAY).alias("median_days")
    )
