"""Watch rows that share one link, gathered on the first of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions import links as LK
from linkwatch.functions.text import clean_text
from linkwatch.operators.taxonomy import category_names

CELLS = ("Titre_article", "Resume", "Categorie", "A_garder", "Lien_veille")
#: Processing note of a row whose article is handled on another row.
REPEAT_NOTE = "Ignore : doublon"


def merged_repeats(watch: DataFrame, tax: DataFrame) -> DataFrame:
    """One row per link stored on two rows or more: the smallest ``id``, the other ids as ``repeats``, and the cells it shall have.

    A filled cell of the first row stays. An empty one takes the value of the next row
    that has one; categories count as empty if none is known. An article kept on any
    row is kept, and it is unpublished (Lien_veille '') if any row says so and none
    names an issue. Rows without a link are no repeats.
    """
    named = category_names(watch, tax).select("id", (F.size("names") > 0).alias("named"))
    link = F.get(LK.cell_links(clean_text(F.col("Lien_article"))), 0)
    rows = watch.select("id", link.alias("link"), *CELLS).where("link is not null").join(named, "id")

    def first(cell: str, filled: F.Column) -> F.Column:
        return F.min_by(cell, F.when(filled, F.col("id")))

    def text(cell: str) -> F.Column:
        return first(cell, clean_text(F.col(cell)) != F.lit(""))

    own = {c: F.min_by(c, "id") for c in CELLS}
    sets = rows.groupBy("link").agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.coalesce(text("Titre_article"), own["Titre_article"]).alias("Titre_article"),
        F.coalesce(text("Resume"), own["Resume"]).alias("Resume"),
        F.coalesce(first("Categorie", F.col("named")), own["Categorie"]).alias("Categorie"),
        F.when(F.bool_or("A_garder"), True).otherwise(own["A_garder"]).alias("A_garder"),
        F.coalesce(text("Lien_veille"), F.max(F.when(F.col("Lien_veille") == "", "")), own["Lien_veille"]).alias("Lien_veille"),
    )
    return sets.where(F.size("ids") > 1).select(F.get("ids", 0).alias("id"), F.expr("slice(ids, 2, size(ids) - 1)").alias("repeats"), *CELLS)


def repeat_changes(watch: DataFrame, merged: DataFrame) -> DataFrame:
    """The cells of ``watch`` that ``merged`` changes, null where a cell stays; rows without a change are left out.

    First rows take their new cells. The others are no longer kept for an issue, and
    those still to be processed get a note instead.
    """
    firsts = merged.select("id", F.struct(*CELLS).alias("new"))
    others = merged.select(F.explode("repeats").alias("id"), F.lit(None).cast(firsts.schema["new"].dataType).alias("new"))
    rows = watch.join(firsts.unionAll(others), "id")
    other = F.col("new").isNull()
    cells = {c: F.when(~other & ~F.col(c).eqNullSafe(F.col(f"new.{c}")), F.col(f"new.{c}")) for c in CELLS}
    cells["A_garder"] = F.when(other & F.col("A_garder"), False).otherwise(cells["A_garder"])
    cells["Traitement"] = F.when(other & (clean_text(F.col("Traitement")) == ""), REPEAT_NOTE)
    return rows.select("id", *(v.alias(c) for c, v in cells.items())).dropna("all", subset=list(cells))
