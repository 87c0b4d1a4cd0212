"""The newsletter job: kept, unpublished rows as Markdown by section."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch import schemas
from linkwatch.operators import newsletter as N
from linkwatch.operators.sequence import with_sequence
from linkwatch.session import work_path
from linkwatch.sinks.store import committed_attempt, seeded_store, write_once
from linkwatch.sinks.text_file import write_lines
from linkwatch.sources.tables import read_table
from linkwatch.plans import sql_fragments as Q
from linkwatch.functions.text import clean_text_sql


# DuckDB SQL stating the result of the newsletter steps, over the same tables.
SECTION_ASSIGNMENT_SQL = f"WITH {Q.SECTION_CTES} SELECT id, Rubrique FROM sa"

SECTION_SIZES_SQL = f"""
WITH {Q.SECTION_CTES}
SELECT so.Rubrique, so.rank, count(sa.id) AS articles FROM so LEFT JOIN sa USING (Rubrique) GROUP BY ALL
"""

NEWSLETTER_LINES_SQL = f"""
WITH {Q.SECTION_CTES},
e AS (
  SELECT sa.id, sa.Rubrique, so.rank, kept.Titre_article, kept.Lien_article, kept.Resume, cl.labels
  FROM sa JOIN so USING (Rubrique) JOIN kept USING (id) JOIN cl USING (id)
),
blocks AS (
  SELECT rank, 0 AS kind, 0 AS id, '## ' || Rubrique || ' :' AS block FROM (SELECT DISTINCT rank, Rubrique FROM e)
  UNION ALL
  SELECT rank, 1, id, '- [' || coalesce(Titre_article, 'None') || '](' || coalesce(Lien_article, 'None') || '): '
                      || coalesce(Resume, 'None') || chr(10) || 'Catégories : ' || array_to_string(labels, ', ') || chr(10)
  FROM e
),
lines AS (
  SELECT rank, kind, id, unnest(string_split(block, chr(10))) AS line, unnest(range(len(string_split(block, chr(10))))) AS n
  FROM blocks
)
SELECT row_number() OVER (ORDER BY rank, kind, id, n) AS ord, line FROM lines
"""


NEW_ISSUE = "https://letters.example.org/new-issue"
PUBLISHED = "ord bigint, id bigint, Rubrique string, Lien_veille string"

PUBLISH_ISSUE_SQL = f"""
WITH {Q.SECTION_CTES}
SELECT row_number() OVER (ORDER BY so.rank, sa.id) AS ord, sa.id, sa.Rubrique, {Q.q(NEW_ISSUE)} AS Lien_veille
FROM sa JOIN so USING (Rubrique)
"""

ISSUE_SECTIONS_SQL = f"""
WITH {Q.SECTION_CTES.replace("WHERE A_garder AND Lien_veille = ''", "WHERE A_garder AND " + clean_text_sql("Lien_veille") + " <> ''")}
SELECT {clean_text_sql("kept.Lien_veille")} AS issue, sa.Rubrique, so.rank, count(*) AS articles
FROM sa JOIN so USING (Rubrique) JOIN kept USING (id)
GROUP BY ALL
"""

def section_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each kept row in its first section by rank, and in no other."""
    return N.section_assignment(read_table(spark, base, "watch_rows"), read_table(spark, base, "taxonomy")).select(
        "id", "Rubrique"
    )


def section_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Articles per newsletter section in the next issue."""
    return N.section_sizes(read_table(spark, base, "watch_rows"), read_table(spark, base, "taxonomy"))


def newsletter_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Numbered newsletter lines; also written in order as one text file at ``out``
    (a new folder under the checkpoint root by default)."""
    lines = N.newsletter_lines(read_table(spark, base, "watch_rows"), read_table(spark, base, "taxonomy"))
    write_lines(lines, out or work_path(spark, "newsletter"))
    return lines


def publish_issue(spark: SparkSession, base: str, issue: str = NEW_ISSUE, root: str | None = None) -> DataFrame:
    """Write the text of the next issue, then mark its articles as published in ``issue``, a url.

    The articles are chosen once: a run that stopped after the text was written is
    taken up where it stopped, with the same articles. Articles kept later wait for
    another issue. Returns the articles that this run marked, in the issue's order.
    """
    if not issue.strip():
        raise ValueError("an issue needs a url")
    root = root or work_path(spark, "publish")
    store = seeded_store(spark, f"{root}/watch", schemas.WATCH_ROWS, read_table(spark, base, "watch_rows"))
    watch, tax = store.read(), read_table(spark, base, "taxonomy")
    own = f"{root}/issues/{hashlib.sha256(issue.encode()).hexdigest()}"
    if committed_attempt(spark, f"{own}/articles") is None and N.section_assignment(watch, tax).isEmpty():
        return spark.createDataFrame([], PUBLISHED)
    placed = with_sequence(N.section_assignment(watch, tax), ["rank", "id"], "ord").select(
        "ord", "id", "Rubrique", F.lit(issue).alias("Lien_veille"))
    articles = write_once(placed, f"{own}/articles", placed.schema)
    if committed_attempt(spark, f"{own}/text") is None:
        chosen = watch.join(articles.select("id"), "id", "left_semi")
        write_lines(N.newsletter_lines(chosen, tax), f"{own}/text/attempt=t{uuid.uuid4().hex}")
    marked = watch.where(F.col("Lien_veille") == issue).select("id")
    new = articles.join(marked, "id", "left_anti").select(*articles.columns)
    store.update(new.select("id", "Lien_veille"))
    return new


def issue_sections(spark: SparkSession, base: str) -> DataFrame:
    """Per published issue and section, the articles it held: how past issues
    were composed."""
    return N.issue_sections(read_table(spark, base, "watch_rows"), read_table(spark, base, "taxonomy"))
