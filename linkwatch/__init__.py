"""linkwatch: curate links shared in chat rooms, as Spark DataFrame jobs.

Three jobs share one set of column functions and operators:

* extract    chat export lines -> one new watch row per external link not yet stored
* complete   unprocessed watch rows -> partial cell updates from page snapshots and
             language-model answers, applied back to the watch table
* newsletter kept, unpublished watch rows -> Markdown lines grouped by section

Every operator is a function from DataFrames to DataFrames written with native
column expressions, so Catalyst prunes, pushes filters down and codegens them.
"""

__all__ = ["schemas"]
