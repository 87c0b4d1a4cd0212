"""Reports over chat export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwatch.operators import intake as IN
from linkwatch.operators import messages as M
from linkwatch.operators import rooms as RM
from linkwatch.operators import sketches as SK
from linkwatch.session import work_path
from linkwatch.sinks.quarantine import quarantine_new_lines
from linkwatch.sources.tables import read_table
from linkwatch.plans import sql_fragments as Q
from linkwatch.functions.text import clean_text_sql

# DuckDB SQL stating the result of some reports, over the same tables.
CHAT_SCAN_SQL = """
SELECT export_file, pos, event_id, room_id, origin_server_ts,
       coalesce(content.body, '') AS body, coalesce(content.formatted_body, '') AS formatted_body
FROM chat_messages
"""

VALIDATE_CHAT_EXPORT_SQL = """
SELECT export_file, pos, event_id, room_id,
       CASE WHEN content IS NULL THEN 'no content' WHEN room_id IS NULL THEN 'no room' ELSE 'no event' END AS reason
FROM chat_messages
WHERE content IS NULL OR room_id IS NULL OR event_id IS NULL
"""

MESSAGE_PERMALINKS_SQL = """
SELECT export_file, pos, 'https://tchap.gouv.fr/#/room/' || room_id || '/' || event_id AS msg_link
FROM chat_messages
"""

CROSS_EXPORT_REPEATS_SQL = """
SELECT event_id, count(DISTINCT export_file) AS files, count(*) AS rows, min(export_file) AS first_file
FROM chat_messages
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
"""

LATE_MESSAGES_SQL = """
WITH lines AS (
  SELECT export_file, pos, max(origin_server_ts) AS ts FROM chat_messages GROUP BY export_file, pos
), runs AS (
  SELECT export_file, pos, ts,
         max(ts) OVER (PARTITION BY export_file ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM lines
)
SELECT export_file, pos, prev - ts AS lag_ms FROM runs WHERE prev > ts
"""

HTML_LINKS_SQL = f"""
WITH {Q.HTML_LINK_CTES}
SELECT c.export_file, c.pos, hl.link, hl.title FROM c JOIN hl USING (rid)
"""

RAW_LINKS_SQL = f"""
SELECT export_file, pos, {Q.raw_link_sql(Q.RAW_LINK_MATCH)} AS link FROM chat_messages
"""

PARIS_TIME_SQL = f"""
SELECT export_file, pos, {Q.paris_minute_sql("origin_server_ts")} AS date FROM chat_messages
"""

MESSAGE_ALL_LINKS_SQL = f"""
SELECT export_file, pos, {Q.cell_links_sql("content.body")} AS links FROM chat_messages
"""

MESSAGE_LINKS_SQL = f"""
WITH {Q.FIRST_MESSAGE_CTES}
SELECT title AS link_text, link AS hyperlink, msg_link, body, CAST(floor(origin_server_ts / 1000) AS BIGINT) AS origin_server_ts
FROM fm
"""

LINK_SHARE_COUNTS_SQL = f"""
WITH {Q.DISTINCT_MESSAGE_CTES}
SELECT link, count(*) AS messages, count(DISTINCT room_id) AS rooms,
       min(origin_server_ts) AS first_ts, max(origin_server_ts) AS last_ts
FROM dm WHERE link IS NOT NULL GROUP BY link
"""

ROOM_DAILY_LINKS_SQL = f"""
WITH {Q.DISTINCT_MESSAGE_CTES}
SELECT room_id, left({Q.paris_minute_sql("origin_server_ts")}, 10) AS day,
       count(*) AS messages, count(link) AS with_link, count(DISTINCT link) AS links
FROM dm GROUP BY ALL
"""

TOP_DOMAINS_SQL = f"""
WITH {Q.DISTINCT_MESSAGE_CTES},
hc AS (SELECT {Q.host_sql("link")} AS host, count(*) AS messages, count(DISTINCT link) AS links
       FROM dm WHERE link IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, host ASC) AS INTEGER) AS rank, host, messages, links
FROM hc ORDER BY messages DESC, host ASC LIMIT 20
"""

SENDER_LINK_COUNTS_SQL = f"""
WITH {Q.DISTINCT_MESSAGE_CTES},
wl AS (SELECT * FROM dm WHERE link IS NOT NULL AND sender IS NOT NULL),
fs AS (SELECT link, arg_min(sender, (export_file, pos)) AS sender FROM wl GROUP BY link),
per AS (SELECT sender, count(*) AS shared, count(DISTINCT link) AS links FROM wl GROUP BY sender),
firsts AS (SELECT sender, count(*) AS n FROM fs GROUP BY sender)
SELECT per.sender, per.shared, per.links, coalesce(firsts.n, 0) AS first_shares
FROM per LEFT JOIN firsts USING (sender)
"""

ROOM_CATEGORY_MIX_SQL = f"""
WITH {Q.FIRST_MESSAGE_CTES},
fr AS (SELECT link, room_id FROM m1 WHERE rn = 1),
{Q.CATEGORY_NAME_CTES.strip()},
st AS (SELECT id, {clean_text_sql("Lien_article")} AS link FROM watch_rows)
SELECT fr.room_id, u.name, count(*) AS rows
FROM st JOIN fr USING (link) JOIN cn USING (id), unnest(list_distinct(cn.names)) AS u(name)
WHERE st.link <> ''
GROUP BY ALL
"""


LINK_INTAKE_LAG_SQL = f"""
WITH {Q.DISTINCT_MESSAGE_CTES},
shares AS (SELECT link, min(origin_server_ts) AS ts FROM dm WHERE link IS NOT NULL GROUP BY link),
added AS (SELECT w.Lien_article AS link, min(a.added_at) AS added_at FROM watch_rows w JOIN watch_added a USING (id) GROUP BY 1),
lags AS (
  SELECT left({Q.paris_minute_sql("ts")}, 7) AS month,
         epoch_us(added_at) - CASE WHEN ts >= 1000000000000 THEN ts * 1000 ELSE ts * 1000000 END AS lag
  FROM shares LEFT JOIN added USING (link)
)
SELECT month, count(*) AS links, count(lag) AS curated, median(lag) / 86400000000 AS median_days
FROM lags WHERE lag IS NULL OR lag >= 0 GROUP BY month
"""


def _chat(spark: SparkSession, base: str) -> DataFrame:
    """Chat lines."""
    return read_table(spark, base, "chat_messages")


def chat_scan(spark: SparkSession, base: str) -> DataFrame:
    """One flat row per export line; a missing body or formatted body reads as ''."""
    return M.chat_scan(_chat(spark, base))


def validate_chat_export(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Lines without content, room or event id, with the first failing check as reason.

    They are also added to the quarantine table at ``root``, each line once.
    """
    quarantine_new_lines(_chat(spark, base), f"{root or work_path(spark, 'validate')}/quarantine")
    return M.validate_chat_export(_chat(spark, base))


def message_permalinks(spark: SparkSession, base: str) -> DataFrame:
    """The permalink of each line, built from its room and event ids."""
    return M.message_permalinks(_chat(spark, base))


def html_links(spark: SparkSession, base: str) -> DataFrame:
    """First external anchor of each line's HTML, quoted replies and internal links left out, and its text."""
    return M.html_links(_chat(spark, base))


def raw_links(spark: SparkSession, base: str) -> DataFrame:
    """First plain-text url of each line's formatted body; null when that one is internal."""
    return M.raw_links(_chat(spark, base))


def paris_time(spark: SparkSession, base: str) -> DataFrame:
    """Send time of each line as Paris wall-clock text to the minute."""
    return M.paris_times(_chat(spark, base))


def message_all_links(spark: SparkSession, base: str) -> DataFrame:
    """Every external link of each line's plain body, in order, without repeats."""
    return M.message_all_links(_chat(spark, base))


def message_links(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct link from its first message in file order: title, permalink, text, time."""
    return M.message_links(_chat(spark, base)).select("link_text", "hyperlink", "msg_link", "body", "origin_server_ts")


def link_share_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per link: messages, rooms, first and last share time; each event id counts once."""
    return M.link_share_counts(_chat(spark, base))


def room_daily_links(spark: SparkSession, base: str) -> DataFrame:
    """Per room and Paris day: messages, messages with a link, distinct links."""
    return M.room_daily_links(_chat(spark, base))


def top_domains(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` sites whose links were shared in most messages, ranked."""
    return M.top_domains(_chat(spark, base), k)


def sender_link_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per sender: messages with a link, distinct links, links they shared first."""
    return M.sender_link_counts(_chat(spark, base))


def cross_export_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Event ids present in several export files or several times in one."""
    return M.cross_export_repeats(_chat(spark, base))


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Lines sent before a line that precedes them in their file, with how late they are."""
    return M.late_messages(_chat(spark, base))


def approx_room_link_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct links per room, estimated with a HyperLogLog sketch."""
    return SK.approx_room_link_reach(_chat(spark, base))


def approx_share_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of shares per link, approximate within a stated rank error; the maximum exact."""
    return SK.approx_share_quantiles(_chat(spark, base))


def approx_top_domains(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most shared sites and their message counts, in one aggregation."""
    return SK.approx_top_domains(_chat(spark, base), k)


def room_category_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per chat room, the category names of the watch rows whose link was first
    shared there: which room feeds which topics."""
    return RM.room_category_mix(_chat(spark, base), read_table(spark, base, "watch_rows"), read_table(spark, base, "taxonomy"))


def link_intake_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per month, how many shared links got a watch row, and the median days from first share to row."""
    return IN.link_intake_lag(_chat(spark, base), read_table(spark, base, "watch_rows"), read_table(spark, base, "watch_added"))
