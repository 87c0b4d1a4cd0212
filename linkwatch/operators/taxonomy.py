"""The closed category taxonomy and the lookups built on it.

Lookups (id to name, name to id, id to display label) are equi-joins on the id or
the label and a regrouping by row id; Spark broadcasts the taxonomy when its size
allows.

Two "unknown category" rules exist and are kept apart: decoding ids for the
model drops unknown items (``category_names``), while display labels keep them
as text (``category_labels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.functions.text import clean_text, parse_integer


def taxonomy_maps(tax: DataFrame) -> DataFrame:
    """id -> cleaned name; ``is_primary`` marks the smallest id of each name."""
    named = tax.select("id", clean_text(F.col("Categories")).alias("name")).where(
        F.col("id").isNotNull() & (F.col("name") != F.lit(""))
    )
    first = named.groupBy("name").agg(F.min("id").alias("first_id"))
    return named.join(first, "name").select("id", "name", (F.col("id") == F.col("first_id")).alias("is_primary"))


def name_to_id(tax: DataFrame) -> DataFrame:
    return taxonomy_maps(tax).where("is_primary").select("name", F.col("id").alias("ref_id"))


def vocabulary(tax: DataFrame) -> DataFrame:
    """Distinct names, ranked by the smallest id carrying them."""
    firsts = taxonomy_maps(tax).groupBy("name").agg(F.min("id").alias("first_id"))
    # A closed list of a few dozen names: one ordered window is cheap.
    return firsts.select(F.row_number().over(Window.orderBy("first_id")).cast("int").alias("ord"), "name")


def _items_after_marker(c: F.Column) -> F.Column:
    """The reference list without a leading 'L' marker (only the first item)."""
    arr = F.coalesce(c, F.array().cast("array<string>"))
    return F.when(F.get(arr, 0) == F.lit("L"), F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))).otherwise(arr)


def category_names(watch: DataFrame, tax: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each row's reference list decoded to names; unknown or non-integer items
    dropped, order and repeats kept. Rows without items get []."""
    rows = watch.select("id", _items_after_marker(F.col("Categorie")).alias("items"))
    items = rows.select("id", F.posexplode("items").alias("p", "item")).select(
        "id", "p", parse_integer(F.col("item")).alias("ref")
    )
    maps = taxonomy_maps(tax).select(F.col("id").alias("ref"), "name")
    named = items.join(maps, "ref").groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("p", "name"))), lambda x: x["name"]).alias("names")
    )
    return rows.select("id").join(named, "id", "left").select(
        "id", F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names")
    )


def unknown_category_refs(watch: DataFrame, tax: DataFrame) -> DataFrame:
    items = watch.select("id", F.explode(_items_after_marker(F.col("Categorie"))).alias("item")).where(
        F.col("item").isNotNull()
    )
    known = taxonomy_maps(tax).select(F.col("id").alias("ref"))
    tagged = items.withColumn("ref", parse_integer(F.col("item")))
    unknown = tagged.join(known, "ref", "left_anti")
    return unknown.groupBy("item").agg(F.countDistinct("id").alias("rows"))


def with_category_ids(parsed: DataFrame, tax: DataFrame) -> DataFrame:
    """``parsed`` answers plus ``ids``: the names of each usable answer encoded
    as taxonomy ids (unknown names dropped, order and repeats kept); null when
    no name maps or the answer is unusable.

    Adding the column to the parsed rows, instead of joining a second result
    back on id, parses each answer once.
    """
    ok = parsed.where(~F.col("error"))
    items = ok.select("id", F.posexplode("categories").alias("p", "name"))
    mapped = items.join(name_to_id(tax), "name").groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("p", "ref_id"))), lambda x: x["ref_id"]).alias("ids")
    )
    return parsed.join(mapped, "id", "left")


def category_refs(parsed: DataFrame, tax: DataFrame) -> DataFrame:
    """Names of each usable answer encoded as ids; null when no name maps."""
    return with_category_ids(parsed, tax).where(~F.col("error")).select("id", "ids")


def repaired_refs(watch: DataFrame, tax: DataFrame) -> DataFrame:
    """``id, Categorie`` of the rows whose reference list needs repair.

    A repaired list is the marker, then the ids that the taxonomy knows, each as the
    one id its label stands for, in order and without repeats. Null and empty
    lists stay as they are.
    """
    rows = watch.where(F.size("Categorie") > 0).select("id", F.col("Categorie").alias("old"))
    items = rows.select("id", F.posexplode(_items_after_marker(F.col("old"))).alias("p", "item")).select(
        "id", "p", parse_integer(F.col("item")).alias("ref")
    )
    main = taxonomy_maps(tax).select(F.col("id").alias("ref"), "name").join(name_to_id(tax), "name")
    kept = items.join(main.select("ref", F.col("ref_id").cast("string").alias("main")), "ref").groupBy("id").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("p", "main"))), lambda x: x["main"])).alias("ids")
    )
    new = F.concat(F.array(F.lit("L")), F.coalesce("ids", F.array().cast("array<string>")))
    return rows.join(kept, "id", "left").select("id", "old", new.alias("Categorie")).where(~F.col("old").eqNullSafe(F.col("Categorie"))).drop("old")


def _sorted_ignoring_case(labels: F.Column) -> F.Column:
    keyed = F.transform(labels, lambda v: F.struct(F.lower(v).alias("k"), v.alias("v")))
    return F.transform(F.array_sort(keyed), lambda x: x["v"])


def category_labels(rows: DataFrame, tax: DataFrame) -> DataFrame:
    """Display labels of each row: ids as the taxonomy's label as stored, other
    items as their own text, 'L' and nulls dropped, sorted by lower case."""
    items = rows.select("id", F.explode(F.coalesce(F.col("Categorie"), F.array().cast("array<string>"))).alias("item"))
    items = items.where(F.col("item").isNotNull() & (F.col("item") != F.lit("L")))
    labels = tax.where(F.col("id").isNotNull()).select(F.col("id").cast("string").alias("item"), F.col("Categories").alias("label"))
    shown = items.join(labels, "item", "left").select("id", F.coalesce(F.col("label"), F.col("item")).alias("label"))
    grouped = shown.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.lower("label").alias("k"), F.col("label").alias("v")))),
                    lambda x: x["v"]).alias("labels")
    )
    return rows.select("id").join(grouped, "id", "left").select(
        "id", F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels")
    )


def section_labels(tax: DataFrame) -> DataFrame:
    return (
        tax.where(F.col("Rubrique").isNotNull())
        .groupBy("Rubrique")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "Categories"))), lambda x: x["Categories"]).alias("labels"))
        .select("Rubrique", F.filter("labels", lambda x: x.isNotNull()).alias("labels"))
    )


def section_order(tax: DataFrame) -> DataFrame:
    orders = tax.where(F.col("Rubrique").isNotNull()).groupBy("Rubrique").agg(F.min("Ordre").alias("Ordre"))
    # Sections of a closed list: a single ordered window is cheap.
    w = Window.orderBy(F.col("Ordre").asc_nulls_last(), F.col("Rubrique").asc())
    return orders.select("Rubrique", "Ordre", F.row_number().over(w).cast("int").alias("rank"))


def taxonomy_conflicts(tax: DataFrame) -> DataFrame:
    cleaned = tax.select("id", clean_text(F.col("Categories")).alias("label"), "Rubrique", "Ordre")
    labels = (
        cleaned.where(F.col("label") != F.lit(""))
        .groupBy("label")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select(F.lit("label").alias("kind"), F.col("label").alias("value"), "ids")
    )
    orders = (
        cleaned.where(F.col("Rubrique").isNotNull())
        .groupBy("Rubrique")
        .agg(
            F.countDistinct("Ordre").alias("n"),
            F.sort_array(F.collect_list(F.when(F.col("Ordre").isNotNull(), F.col("id")))).alias("ids"),
        )
        .where(F.col("n") >= 2)
        .select(F.lit("order").alias("kind"), F.col("Rubrique").alias("value"), "ids")
    )
    blank = cleaned.where(F.col("label") == F.lit("")).select(
        F.lit("blank").alias("kind"), F.lit("").alias("value"), F.array("id").alias("ids")
    )
    no_section = cleaned.where(F.col("Rubrique").isNull()).select(
        F.lit("no_section").alias("kind"), F.lit("").alias("value"), F.array("id").alias("ids")
    )
    return labels.unionByName(orders).unionByName(blank).unionByName(no_section)
