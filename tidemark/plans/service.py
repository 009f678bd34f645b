"""The web-hit service: one call that lands a topic's hits and counts them live.

Two streams read the topic, each with a checkpoint of its own. One lands every record
as Parquet. The other counts records per zip in sliding windows, which SQL reads
under a view's name while the service runs. Both go on until they are stopped, and a
restart in the same folder continues both.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.attribution import Duration
from tidemark.plans.hits import TOPIC, hit_stream, start_prefix_landing, zip_counts
from tidemark.schemas import PREFIX_LANDED_HITS
from tidemark.session import duration_text, run_folder
from tidemark.sources.files import read_output
from tidemark.sources.kafka import read_kafka
from tidemark.streaming.changes import to_changes


class WebHitService(NamedTuple):
    """The two running streams."""

    landing: StreamingQuery
    counts: StreamingQuery

    def wait_for_input(self) -> None:
        """Wait until all that the topic holds now is landed and counted. Raises the
        error of a stream that failed."""
        for query in self:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop both streams. What they had not finished is done after a restart."""
        for query in self:
            query.stop()


def start_web_hits(
    records: DataFrame,
    folder: str,
    every: Duration = "25 seconds",
    view: str = "zip_hits",
    delay: Duration | None = None,
) -> WebHitService:
    """Land a stream of topic records under ``<folder>/hits`` and keep the catalog view
    ``view`` (``window, zip, count``) up to date; returns at once.

    Without ``delay`` every record counts, however late, and the state keeps all windows.
    With it, windows are dropped from the state once they are that far behind.
    """
    trigger = {"processingTime": duration_text(every)}
    landing = start_prefix_landing(records, f"{folder}/hits", f"{folder}/landing-checkpoint", trigger)
    try:
        counts = to_changes(zip_counts(records, delay=delay), f"{folder}/counts", f"{folder}/counts-checkpoint",
                            trigger, keys=["window", "zip"], view=view)
    except Exception:
        landing.stop()
        raise
    return WebHitService(landing, counts)


def serve_topic(
    spark: SparkSession,
    servers: str,
    folder: str,
    topic: str = TOPIC,
    every: Duration = "25 seconds",
    view: str = "zip_hits",
    delay: Duration | None = None,
    **options: str,
) -> WebHitService:
    """``start_web_hits`` for a topic of the brokers ``servers``. ``options`` go to the
    consumer, such as ``maxOffsetsPerTrigger`` to bound micro-batches."""
    return start_web_hits(read_kafka(spark, servers, topic, **options), folder, every, view, delay)


def landed_and_counted(landed: DataFrame, counts: DataFrame) -> DataFrame:
    """Landed rows and the sum of live counts per zip, to see that neither output lost or
    repeated records: with windows twice as long as their slide, ``counted`` is twice
    ``landed``."""
    both = landed.select("zip", F.lit(1).alias("landed"), F.lit(0).alias("counted")).union(
        counts.select("zip", F.lit(0), "count"))
    return both.groupBy("zip").agg(F.sum("landed").alias("landed"), F.sum("counted").alias("counted"))


def web_hits_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the service over the stored topic until all of it is done, stop it, and
    compare its two outputs per zip."""
    run = run_folder(spark, "web_hits_service")
    view = f"zip_hits_{uuid.uuid4().hex}"
    service = start_web_hits(hit_stream(spark, tables_dir), run, "1 second", view)
    try:
        service.wait_for_input()
    finally:
        service.stop()
    compared = landed_and_counted(read_output(spark, f"{run}/hits", PREFIX_LANDED_HITS), spark.table(view))
    spark.sql(f"DROP VIEW {view}")
    return compared
