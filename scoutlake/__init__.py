"""scoutlake: company screening and research analytics on Spark DataFrames.

The package turns a company list and the append-only logs that screening and
research write into work queues, reports and the findings deliverable.  Every
function takes and returns DataFrames (or paths for the jobs in ``plans``), so
the plans are declared once and Catalyst decides how to run them.

Layout:
    sources    reading tables and logs, appending logs, CSV exports
    functions  column expressions (text, URLs, JSON recovery, timestamps)
    operators  DataFrame-to-DataFrame building blocks
    plans      named jobs of (spark, tables_dir) that read the tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
