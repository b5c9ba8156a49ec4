"""Keep the warehouse current as board polls land.

The landing folder is read as a file stream with the fixed poll schema.  Each
micro-batch runs the load job (:func:`boardwise.plans.jobs.ingest_boards`)
under the micro-batch id, so a batch replayed after a restart rewrites its own
log partitions and skips runs the ledger already holds.  There is no watermark:
a revision or a poll may arrive at any age and still re-folds its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardwise import schemas
from boardwise.plans.jobs import ingest_boards
from boardwise.sources.boards import read_station_lists


def stream_boards(spark: SparkSession, landing: str, root: str, checkpoint: str,
                  vehicle_classes: DataFrame | None = None,
                  station_lists: str | None = None,
                  available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``landing`` into the warehouse at ``root``.

    ``available_now`` processes everything landed so far and stops (catch-up
    after downtime); otherwise ``processing_time`` sets the trigger interval.
    ``station_lists`` is the folder where catalogue fetches land. Every batch looks
    there again and loads the fetches that the warehouse doesn't have yet.
    """
    reader = spark.readStream.schema(schemas.BOARD_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    polls = reader.parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_boards(spark, batch, root, vehicle_classes=vehicle_classes,
                      station_lists=station_lists and read_station_lists(spark, station_lists),
                      batch_id=f"stream-{batch_id}")

    writer = polls.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
