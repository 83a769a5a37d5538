"""panelkit: Spark jobs for exploring location-by-day epidemic panels and cleaning
property sales records.

The package is organised by role:

* ``panelkit.functions`` - Column expressions (text-to-number parsing, percentages,
  address splitting, name normalisation).
* ``panelkit.operators`` - reusable DataFrame -> DataFrame transforms (running totals,
  group fill, duplicate numbering, quantiles, connected components, table mutations).
* ``panelkit.sources`` - declared table schemas, typed ingestion with quarantine,
  report-line parsing, staging tables, views and snapshot writes.
* ``panelkit.plans`` - the analyses and cleaning jobs built from the above; every job
  has a ``(spark, base_dir)`` entry point that reads the tables under ``base_dir``.
* ``panelkit.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
