"""Jobs and reports over a folder of tables: each function takes (spark, base).

``base`` is the folder holding the tables (``{base}/{name}.parquet``). Read-only
reports return a DataFrame; jobs that write also return what they report.
"""
