"""Newsletter layout: kept rows placed in their first section, as Markdown lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.operators.sequence import with_sequence
from linkwatch.operators.taxonomy import category_labels, section_labels, section_order
from linkwatch.functions.text import clean_text
from linkwatch.operators.watch import kept_rows


def label_best_section(tax: DataFrame) -> DataFrame:
    """For each label, the best-ranked section listing it (a few dozen rows)."""
    pairs = section_labels(tax).select("Rubrique", F.explode("labels").alias("label"))
    ranked = pairs.join(section_order(tax).select("Rubrique", "rank"), "Rubrique")
    return ranked.groupBy("label").agg(F.min(F.struct("rank", "Rubrique")).alias("best"))


def section_assignment(watch: DataFrame, tax: DataFrame) -> DataFrame:
    """Each kept row in the first section (by rank) holding one of its labels."""
    return place_rows(kept_rows(watch), tax)


def place_rows(rows: DataFrame, tax: DataFrame) -> DataFrame:
    """``(id, Rubrique, rank)``: each of ``rows`` in the first section, by rank,
    whose labels include one of the row's display labels; rows without such a
    section are left out."""
    labels = category_labels(rows, tax).select("id", F.explode("labels").alias("label"))
    hits = labels.join(label_best_section(tax), "label")
    placed = hits.groupBy("id").agg(F.min("best").alias("best"))
    return placed.select("id", F.col("best.Rubrique").alias("Rubrique"), F.col("best.rank").alias("rank"))


def section_sizes(watch: DataFrame, tax: DataFrame) -> DataFrame:
    counts = section_assignment(watch, tax).groupBy("Rubrique").agg(F.count(F.lit(1)).alias("articles"))
    return section_order(tax).join(counts, "Rubrique", "left").select(
        "Rubrique", "rank", F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")
    )


def _none(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("None"))


def newsletter_lines(watch: DataFrame, tax: DataFrame) -> DataFrame:
    """Numbered lines: per section a heading, then per row an entry line, a
    category line and an empty line. Cell text with newlines spans lines."""
    kept = kept_rows(watch)
    placed = section_assignment(watch, tax)
    labels = category_labels(kept, tax)
    rows = kept.join(placed, "id").join(labels, "id")
    entry = F.concat(
        F.lit("- ["), _none("Titre_article"), F.lit("]("), _none("Lien_article"), F.lit("): "), _none("Resume"),
        F.lit("\nCatégories : "), F.array_join("labels", ", "), F.lit("\n"),
    )
    entries = rows.select("rank", F.lit(1).alias("kind"), "id", entry.alias("block"))
    headings = placed.select("rank", "Rubrique").distinct().select(
        "rank", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("id"),
        F.concat(F.lit("## "), F.col("Rubrique"), F.lit(" :")).alias("block"),
    )
    blocks = headings.unionByName(entries)
    lines = blocks.select("rank", "kind", "id", F.posexplode(F.split("block", "\n")).alias("n", "line"))
    numbered = with_sequence(lines, ["rank", "kind", "id", "n"], "ord")
    return numbered.select("ord", "line")


def issue_sections(watch: DataFrame, tax: DataFrame) -> DataFrame:
    """Per published issue and section: how many articles the issue held there.

    Published rows are kept rows whose ``Lien_veille`` (the issue url, cleaned)
    is not empty; each is placed in its first section by the newsletter's rule.
    """
    issue = clean_text(F.col("Lien_veille"))
    published = watch.where(F.col("A_garder") & (issue != F.lit(""))).select("*", issue.alias("issue"))
    placed = place_rows(published, tax)
    return (
        published.select("id", "issue").join(placed, "id")
        .groupBy("issue", "Rubrique", "rank").agg(F.count(F.lit(1)).alias("articles"))
        .select("issue", "Rubrique", "rank", "articles")
    )
