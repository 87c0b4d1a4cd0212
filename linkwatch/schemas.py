"""Declared schemas of the tables the jobs read and write.

Schemas are declared rather than inferred: inference needs a pass over the data
and fails on an empty table.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

CONTENT = T.StructType([
    T.StructField("msgtype", S),
    T.StructField("body", S),
    T.StructField("formatted_body", S),
    T.StructField("format", S),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("export_file", S),
    T.StructField("pos", L),
    T.StructField("event_id", S),
    T.StructField("room_id", S),
    T.StructField("sender", S),
    T.StructField("origin_server_ts", L),
    T.StructField("content", CONTENT),
])

WATCH_ROWS = T.StructType([
    T.StructField("id", L),
    T.StructField("Titre_article", S),
    T.StructField("Lien_article", S),
    T.StructField("Resume", S),
    T.StructField("Categorie", T.ArrayType(S)),
    T.StructField("Doublon_lien", S),
    T.StructField("Traitement", S),
    T.StructField("A_garder", T.BooleanType()),
    T.StructField("Lien_veille", S),
    T.StructField("Quel_chanel", S),
    T.StructField("Message", S),
    T.StructField("Date", S),
])

WATCH_COLUMNS = [f.name for f in WATCH_ROWS.fields]

TAXONOMY = T.StructType([
    T.StructField("id", L),
    T.StructField("Categories", S),
    T.StructField("Rubrique", S),
    T.StructField("Ordre", L),
])

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("url", S),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", S),
    T.StructField("fetched_at", T.TimestampType()),
])

MODEL_ANSWERS = T.StructType([
    T.StructField("id", L),
    T.StructField("raw", S),
    T.StructField("answered_at", T.TimestampType()),
])

# One row per model call: its answer, or why it failed.
MODEL_CALLS = T.StructType([*MODEL_ANSWERS.fields, T.StructField("failure", S)])

COLUMN_META = T.StructType([
    T.StructField("id", S),
    T.StructField("type", S),
    T.StructField("isFormula", T.BooleanType()),
])

WATCH_ADDED = T.StructType([T.StructField("id", L), T.StructField("added_at", T.TimestampType())])

# Update set of the complete job: one nullable column per target cell, null means
# "leave the cell as it is".
UPDATES = T.StructType([
    T.StructField("id", L),
    T.StructField("Traitement", S),
    T.StructField("Lien_article", S),
    T.StructField("Titre_article", S),
    T.StructField("Resume", S),
    T.StructField("Categorie", T.ArrayType(L)),
])

# A chat export file as the chat client writes it: {"messages": [...]}.
EXPORT_MESSAGE = T.StructType([
    T.StructField("event_id", S),
    T.StructField("room_id", S),
    T.StructField("sender", S),
    T.StructField("origin_server_ts", L),
    T.StructField("content", CONTENT),
])
EXPORT_FILE = T.StructType([T.StructField("messages", T.ArrayType(EXPORT_MESSAGE))])

TABLES = {
    "chat_messages": CHAT_MESSAGES,
    "watch_rows": WATCH_ROWS,
    "taxonomy": TAXONOMY,
    "page_snapshots": PAGE_SNAPSHOTS,
    "model_answers": MODEL_ANSWERS,
    "page_fetches": PAGE_SNAPSHOTS,
    "watch_added": WATCH_ADDED,
    "column_meta": COLUMN_META,
}
