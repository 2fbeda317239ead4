"""reviewmart: a business-review star-schema warehouse built on Spark.

The package turns raw business, review, reviewer, friendship, elite-year,
check-in and tip sources into fact, dimension and link tables, reports and
data-quality checks. Every job is a lazy DataFrame plan so that Catalyst can
prune columns, push filters into the scans and choose join strategies.

Layout:
    sources/    readers for Parquet, JSON, CSV and JDBC sources
    sinks/      writers for files and JDBC targets
    functions/  Column -> Column helpers (casts, dates, text, keys, hours)
    operators/  DataFrame -> DataFrame building blocks (categories, dedup,
                graph, sketches, terms, top-k, quality checks)
    plans/      the jobs: one function per table or report, taking
                (spark, source_dir) and returning a DataFrame
    streaming/  Structured Streaming loads with checkpointed progress
"""

__all__ = ["schemas"]
