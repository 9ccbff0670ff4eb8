"""Aircraft analytics on Spark.

Batch and streaming DataFrame jobs that turn raw aircraft data into published
tables: daily sightings from flight traces, a registry version history from
daily snapshots, validated community submissions, and airline fleet catalogs
with field-level change logs and summary reports.

Layout:
    sources/    readers and writers for the raw and published formats
    functions/  column expressions (text rules, keys, parsing helpers)
    operators/  table-to-table steps (dedup, dominance, upserts, checks)
    plans/      whole jobs over a data folder, one function per job
    streaming/  incremental forms of the daily jobs
"""

__version__ = "0.1.0"
