"""ledgerspark: profit-and-loss ledger analytics on Apache Spark.

The library ingests delivered ledger exports (encrypted ZIP archives holding
Latin-1, pipe-separated CSV files), stages them as a cleaned and typed Parquet
ledger, builds filtered monthly, quarterly and annual absolute totals in wide or
long form, loads them into catalog serving tables with dense row ids, and
computes total cost as a share of total sales at any grain.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; Python runs only where Spark has no ZIP reader.
"""

from ledgerspark.layout import LedgerLayout, DEFAULT_LAYOUT

__all__ = ["LedgerLayout", "DEFAULT_LAYOUT"]
