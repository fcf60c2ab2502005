"""quotelake: incremental analytics on daily index quotes with Spark.

The library lands quote messages in a raw table, parses them into quote rows,
keeps a type-2 history of each symbol's close, serves a current-close snapshot,
enriches arriving quotes from it and publishes the distance of every close from
its symbol's latest close.  Every step is a DataFrame, SQL or Structured
Streaming job; the subpackages hold:

- ``functions``: column expressions (price text to number, JSON and CSV codecs,
  UTC calendar helpers),
- ``operators``: DataFrame -> DataFrame transforms (per-key winners, SCD2 merge,
  history audits, enrichment, message audits and reports),
- ``sources``: topic, CSV file and table I/O,
- ``streaming``: the daily refresh stages and their orchestration,
- ``plans``: jobs that read the stored tables of a folder and run one analysis.
"""

__version__ = "0.1.0"
