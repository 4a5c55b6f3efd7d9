"""tillroll: retail sales analytics on Spark.

Batch side: raw register lines -> bronze -> silver -> gold marts and analytic
reports.  Streaming side: JSON sale messages -> decoded events -> sliding
window KPIs, audits and archives.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's public API.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
