"""Spark-native analytics for municipal spending filings.

The package turns zipped yearly spending reports into a validated ledger,
restates it in constant money and derives the reports that compare what
each local government committed with what it paid, by area of government.

Layout:

* ``erario.sources``   - readers: landing archives, report lines, tables.
* ``erario.functions`` - column expressions (locale numbers, account codes, rounding).
* ``erario.operators`` - lazy ``DataFrame -> DataFrame`` building blocks.
* ``erario.plans``     - jobs and the named reports built from the operators.
* ``erario.streaming`` - Structured Streaming versions of the ingest.
"""

from erario.errors import ContractError, IngestError

__all__ = ["ContractError", "IngestError"]
