"""Jobs that write to the warehouse: full load, single-table loads, merges and CSV ingestion.

Jobs that persist data take a ``location``. If it is omitted, they do a dry run in scratch storage.
"""
