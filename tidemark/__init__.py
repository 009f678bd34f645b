"""tidemark: event-time analytics on Spark tables and streams.

Three families of jobs share one set of DataFrame building blocks:

* click attribution - watermarked inner and left outer interval joins of
  ad impressions and clicks (``tidemark.plans.attribution``);
* web-hit processing - JSON payload extraction, windowed zip counts and a
  partitioned Parquet landing zone (``tidemark.plans.hits``);
* windowed word counts over timestamped text lines (``tidemark.plans.words``).

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so it runs unchanged on batch and streaming input.
Sources live in ``tidemark.sources``, sinks and query runners in
``tidemark.streaming``.
"""

__version__ = "0.1.0"
