"""Structured Streaming versions of the extract and activity jobs.

Sources are folders of Parquet export lines read with the declared schema;
state lives in the query checkpoint, sinks are keyed change logs written per
micro-batch (``linkwatch.sinks.keyed_log``), so a restart from the same
checkpoint neither loses nor repeats a line.
"""
