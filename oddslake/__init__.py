"""oddslake: Spark jobs for binary prediction-market data.

The library loads market metadata, historical fills, live fill events and
order-book snapshot lines, restates every fill from the YES side, derives
top-of-book, spread, depth and imbalance from every book, keeps the latest
version of each market, and maintains month-partitioned fact tables with
age-based tiering and expiry.

Layout:

* ``functions``  column expressions (no I/O), shared by batch and streaming
* ``sources``    readers for CSV scrapes, category tables, book files
* ``operators``  DataFrame -> DataFrame transforms
* ``plans``      end-to-end jobs and the warehouse they write to
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
