"""Spark-native analytics for labelled, high-dimensional cohort data.

The package turns long expression matrices joined to clinical, survival and
label tables into feature panels, trained classifiers, attributions and
survival statistics, with every step expressed as Spark DataFrame work.

Layout:

* ``sources``    readers and writers for matrices and side tables
* ``functions``  column expressions (barcode rules, label maps, test tails)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      composite study stages and their runnable jobs
* ``streaming``  scoring of uploaded profiles with Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
