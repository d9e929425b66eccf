"""ledgerflow: bank feed processing on Apache Spark.

Turns raw card and account feeds into common ledgers, flags card purchases that
imply impossible travel, totals card spend into monthly invoices, and loads the
results into SQL-queryable tables. Every operator is a DataFrame function, so the
same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
