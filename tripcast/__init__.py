"""tripcast: taxi trip cleaning, weather enrichment, star schema, reports and
hourly demand prediction, expressed as Spark DataFrame jobs.

Layout:
    functions/  column expressions shared by every job (durations, categories, keys)
    sources/    readers for the raw tables and writers for every output format
    operators/  DataFrame -> DataFrame transformations (cleaning, joins, reports, model)
    plans/      runnable jobs taking (spark, tables_dir): read, transform, write, report
    streaming/  Structured Streaming variants of the ingest, weather and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
