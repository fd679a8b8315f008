"""blotter: Spark jobs over located, time-stamped incident records.

The library reads two period exports of incident reports together with a
reverse-geocoding table, a ZIP-code income table and a police-station table,
cleans their dates, codes and amounts, and answers reporting questions with
plain DataFrame plans that Catalyst optimises:

* ``blotter.functions``  column expressions (dates, parts of the day, codes,
  distances, amounts);
* ``blotter.sources``    readers and writers for Parquet, CSV and raw text;
* ``blotter.operators``  joins with a selectable strategy, ranking, grouping
  and an exact grid-based nearest-neighbour search;
* ``blotter.plans``      the end-to-end jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame;
* ``blotter.streaming``  Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
