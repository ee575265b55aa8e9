"""tidewatch: order, log and web-page monitoring jobs on Spark.

The library is a set of ``DataFrame -> DataFrame`` transforms that run unchanged on
batch tables and on Structured Streaming frames, plus thin source and sink builders
and the end-to-end jobs in :mod:`tidewatch.plans`.
"""

__version__ = "0.1.0"
