"""Watch table rows: cleaning, selection, duplicate marks, links, intake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions import links as LK
from linkwatch.functions.text import clean_text, nonempty, reads_greater_than_one

TEXT_CELLS = ("Titre_article", "Lien_article", "Resume", "Traitement")


def clean_cells(watch: DataFrame) -> DataFrame:
    return watch.select("id", *[clean_text(F.col(c)).alias(c) for c in TEXT_CELLS])


def todo_rows(watch: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows whose cleaned Traitement is empty; with ``limit``, the smallest ids.

    ``orderBy(id).limit(n)`` plans as a top-k, not a global sort.
    """
    todo = watch.where(clean_text(F.col("Traitement")) == F.lit(""))
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must be at least 0")
        todo = todo.orderBy("id").limit(limit)
    return todo


def is_duplicate() -> F.Column:
    return reads_greater_than_one(F.col("Doublon_lien"))


def duplicate_flags(watch: DataFrame) -> DataFrame:
    return watch.select("id", is_duplicate().alias("is_duplicate"))


def link_cells(watch: DataFrame) -> DataFrame:
    return watch.select(
        "id",
        LK.cell_links(clean_text(F.col("Lien_article"))).alias("link_links"),
        LK.cell_links(clean_text(F.col("Resume"))).alias("summary_links"),
    )


def candidates() -> F.Column:
    """Links to try, in order: link cell first, then the summary's backups."""
    return F.array_distinct(
        F.concat(LK.cell_links(clean_text(F.col("Lien_article"))), LK.cell_links(clean_text(F.col("Resume"))))
    )


def candidate_links(watch: DataFrame) -> DataFrame:
    return watch.select("id", candidates().alias("candidates"))


def fallback_text() -> F.Column:
    """Existing title and summary, the non-empty ones joined by a newline."""
    return F.concat_ws("\n", nonempty(clean_text(F.col("Titre_article"))), nonempty(clean_text(F.col("Resume"))))


def fallback_texts(watch: DataFrame) -> DataFrame:
    return watch.select("id", fallback_text().alias("text"))


def kept_rows(watch: DataFrame) -> DataFrame:
    """Kept for the newsletter and not yet published (Lien_veille exactly '')."""
    return watch.where(F.col("A_garder") & (F.col("Lien_veille") == F.lit("")))


def stored_link_repeats(watch: DataFrame) -> DataFrame:
    keyed = watch.select("id", clean_text(F.col("Lien_article")).alias("link")).where(F.col("link") != F.lit(""))
    return (
        keyed.groupBy("link")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("rows") >= 2)
    )


def month_of_date() -> F.Column:
    """'yyyy-MM' of the Date text; null when Date is null or too short."""
    return F.when(F.length("Date") >= 7, F.substring("Date", 1, 7))


def backlog_age(watch: DataFrame) -> DataFrame:
    todo = clean_text(F.col("Traitement")) == F.lit("")
    return (
        watch.select(
            F.coalesce(month_of_date(), F.lit("unknown")).alias("month"),
            todo.alias("todo"),
            (todo & is_duplicate()).alias("dup"),
        )
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if("todo").alias("todo"),
            F.count_if("dup").alias("duplicates"),
        )
    )


def row_step_counts(watch: DataFrame) -> DataFrame:
    """One row with the distinct stored links, the unprocessed rows, the duplicates among them and the kept rows."""
    todo = clean_text(F.col("Traitement")) == F.lit("")
    return watch.agg(
        F.countDistinct("Lien_article").alias("stored_links"), F.count_if(todo).alias("todo_rows"),
        F.count_if(todo & is_duplicate()).alias("duplicates"), F.count_if(F.col("A_garder") & (F.col("Lien_veille") == F.lit(""))).alias("kept_rows"),
    )
