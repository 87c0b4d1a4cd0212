"""The quarantine table of chat lines that fail the message checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.operators.messages import validate_chat_export
from linkwatch.sinks.store import TableStore


def quarantine_new_lines(chat: DataFrame, root: str) -> None:
    """Add the unusable lines of ``chat`` to the quarantine table at ``root``, each input line once however often it is read."""
    rejected = validate_chat_export(chat)
    store = TableStore(chat.sparkSession, root, rejected.schema)
    stored = store.read().select(F.col("export_file").alias("stored_file"), F.col("pos").alias("stored_pos"))
    same = F.col("export_file").eqNullSafe(F.col("stored_file")) & F.col("pos").eqNullSafe(F.col("stored_pos"))
    store.append(rejected.join(stored, same, "left_anti"))
