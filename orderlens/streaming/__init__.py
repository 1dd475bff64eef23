"""Structured Streaming jobs that keep tables up to date as exports arrive.

Exports can arrive months late and must not be dropped, so no job uses a watermark. Counts keyed by customer
state and time keep their streaming state in Spark, bounded by the number of time windows. Jobs that track
every order or review persist that state in Parquet tables, so executor memory does not grow with history.

Each job has one function that returns a configured writer, to be started with any trigger, and another that
processes all available data, stops and returns the result. A job's checkpoint is stored next to its tables
in ``location``, so restarting with the same location resumes without losing or duplicating rows.
"""
