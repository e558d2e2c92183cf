"""tillroll: customer analytics for retail invoice lines on Apache Spark.

The package turns raw invoice lines into a clean line table, per-customer
profiles, recency/frequency/monetary (RFM) scores, sales roll-ups, data
quality reports and k-means customer segments.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
functions compose with ``DataFrame.transform`` and Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions (id, date, country and text rules, rounding)
* ``operators``  cleaning steps, quantiles, customers, RFM, dashboard, quality,
                 clustering and segment labelling
* ``sources``    table readers, the CSV export parser and output writers
* ``plans``      the end-to-end batch jobs
* ``streaming``  Structured Streaming ingest of the delivery feed and exports
"""

from tillroll.config import AS_OF, scratch_path

__all__ = ["AS_OF", "scratch_path"]
