"""Readers for the tables and chat export files the jobs consume."""

from linkwatch.sources.tables import read_table, read_tables
from linkwatch.sources.chat_export import read_chat_export
from linkwatch.sources.records import read_records, to_records

__all__ = ["read_table", "read_tables", "read_chat_export", "read_records", "to_records"]
