"""Reports over the taxonomy, category references and model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwatch.operators import answers as A
from linkwatch.operators import complete as C
from linkwatch.operators import taxonomy as T
from linkwatch.operators.watch import kept_rows
from linkwatch.functions.text import clean_text_sql
from linkwatch.sources.tables import read_table
from linkwatch.plans import sql_fragments as Q

# DuckDB SQL stating the result of some reports, over the same tables.
SECTION_ORDER_SQL = """
SELECT Rubrique, Ordre, CAST(row_number() OVER (ORDER BY Ordre ASC NULLS LAST, Rubrique) AS INTEGER) AS rank
FROM (SELECT Rubrique, min(Ordre) AS Ordre FROM taxonomy WHERE Rubrique IS NOT NULL GROUP BY Rubrique)
"""

SECTION_LABELS_SQL = """
SELECT Rubrique, coalesce(list(Categories ORDER BY id) FILTER (WHERE Categories IS NOT NULL), []) AS labels
FROM taxonomy
WHERE Rubrique IS NOT NULL
GROUP BY Rubrique
"""

TAXONOMY_MAPS_SQL = f"""
WITH named AS (
  SELECT id, {clean_text_sql("Categories")} AS name FROM taxonomy WHERE id IS NOT NULL
)
SELECT id, name, id = min(id) OVER (PARTITION BY name) AS is_primary FROM named WHERE name <> ''
"""

VOCABULARY_SQL = f"""
WITH named AS (
  SELECT id, {clean_text_sql("Categories")} AS name FROM taxonomy WHERE id IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY min(id)) AS INTEGER) AS ord, name
FROM named WHERE name <> '' GROUP BY name
"""

CATEGORY_NAMES_SQL = f"WITH {Q.CATEGORY_NAME_CTES} SELECT id, names FROM cn"

UNKNOWN_CATEGORY_REFS_SQL = f"""
WITH {Q.CATEGORY_NAME_CTES}
SELECT item, count(DISTINCT id) AS rows FROM it
WHERE item IS NOT NULL AND (ref IS NULL OR ref NOT IN (SELECT id FROM tm))
GROUP BY item
"""

CATEGORY_LABELS_SQL = f"WITH {Q.SECTION_CTES} SELECT id, labels FROM cl"

TAXONOMY_CONFLICTS_SQL = f"""
WITH t AS (SELECT id, {clean_text_sql("Categories")} AS name, Rubrique, Ordre FROM taxonomy)
SELECT 'label' AS kind, name AS value, list(id ORDER BY id) AS ids FROM t WHERE name <> '' GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'order', Rubrique, list(id ORDER BY id) FILTER (WHERE Ordre IS NOT NULL)
FROM t WHERE Rubrique IS NOT NULL GROUP BY Rubrique HAVING count(DISTINCT Ordre) >= 2
UNION ALL
SELECT 'blank', '', [id] FROM t WHERE name = ''
UNION ALL
SELECT 'no_section', '', [id] FROM t WHERE Rubrique IS NULL
"""

CATEGORY_EXAMPLES_SQL = f"""
WITH {Q.CATEGORY_NAME_CTES},
ex AS (
  SELECT w.id, CASE WHEN {clean_text_sql("w.Titre_article")} <> '' THEN {clean_text_sql("w.Titre_article")}
                    ELSE {clean_text_sql("w.Resume")} END AS content, cn.names
  FROM watch_rows w JOIN cn USING (id)
)
SELECT id, left(content, 200) AS contenu, names AS categorie FROM ex
WHERE len(names) > 0 AND content <> '' ORDER BY id LIMIT {C.DEFAULT_EXAMPLES}
"""


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def taxonomy_maps(spark: SparkSession, base: str) -> DataFrame:
    """Category id to cleaned label, with the id each label maps back to."""
    return T.taxonomy_maps(_t(spark, base, "taxonomy"))


def vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The closed list of category names offered to the model, in order of first id."""
    return T.vocabulary(_t(spark, base, "taxonomy"))


def category_names(spark: SparkSession, base: str) -> DataFrame:
    """Each row's reference list decoded to names; marker and unknown ids dropped."""
    return T.category_names(_t(spark, base, "watch_rows"), _t(spark, base, "taxonomy"))


def unknown_category_refs(spark: SparkSession, base: str) -> DataFrame:
    """Reference items that match no category, with how many rows hold them."""
    return T.unknown_category_refs(_t(spark, base, "watch_rows"), _t(spark, base, "taxonomy"))


def taxonomy_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Taxonomy entries that make lookups ambiguous, one row per finding."""
    return T.taxonomy_conflicts(_t(spark, base, "taxonomy"))


def section_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per newsletter section, the labels that place an article in it."""
    return T.section_labels(_t(spark, base, "taxonomy"))


def section_order(spark: SparkSession, base: str) -> DataFrame:
    """One order number and one rank per newsletter section."""
    return T.section_order(_t(spark, base, "taxonomy"))


def category_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display labels of each kept row, sorted without regard to case."""
    return T.category_labels(kept_rows(_t(spark, base, "watch_rows")), _t(spark, base, "taxonomy"))


def parsed_answers(spark: SparkSession, base: str) -> DataFrame:
    """Each raw model answer parsed into title, summary and category names, or flagged unusable."""
    return A.parsed_answers(_t(spark, base, "model_answers"))


def answer_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Model answers counted by outcome: ok, empty, unmapped or error."""
    return A.answer_outcomes(_t(spark, base, "model_answers"), _t(spark, base, "taxonomy"))


def category_refs(spark: SparkSession, base: str) -> DataFrame:
    """Category names of each usable answer encoded as taxonomy ids."""
    parsed = A.parsed_answers(_t(spark, base, "model_answers"))
    return T.category_refs(parsed, _t(spark, base, "taxonomy"))


def category_examples(spark: SparkSession, base: str, n: int = C.DEFAULT_EXAMPLES) -> DataFrame:
    """The first ``n`` categorised rows as worked examples for the prompt."""
    return C.category_examples(_t(spark, base, "watch_rows"), _t(spark, base, "taxonomy"), n)


def category_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per category, how far the model's answers agree with the categories stored on the watch rows."""
    return A.category_agreement(read_table(spark, base, "watch_rows"), read_table(spark, base, "model_answers"), read_table(spark, base, "taxonomy"))
