"""DataFrame -> DataFrame operators of the extract, complete and newsletter jobs."""
