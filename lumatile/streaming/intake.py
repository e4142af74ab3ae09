"""Streaming counts of uploads, exposures and late arrivals per night and pointing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from lumatile.operators.sky.sketches import observing_night
from lumatile.sources.store import Table, save

INPUT_SCHEMA = """upload_id bigint, visit bigint, ccd int, pointing string,
                    observed_at timestamp_ntz, uploaded_at timestamp_ntz"""
SCHEMA = (
    "night date, pointing string, n_uploads bigint, n_exposures bigint, n_late bigint"
)


def track_intake(
    uploads: DataFrame, output: str, late_hours: int = 24
) -> DataStreamWriter:
    """Maintain the `intake` table from a stream of exposure uploads.

    Structured Streaming does not support distinct aggregations. Each row is therefore expanded into
    an upload event and an exposure event, so that one deduplication serves both distinct counts.
    The state holds ids only, never pixels.
    """
    events_expr = f"""stack(2,
        'upload', upload_id, 0, uploaded_at > observed_at + INTERVAL {late_hours} HOURS,
        'exposure', visit, ccd, false) AS (kind, id, part, late)"""
    events = uploads.where("observed_at IS NOT NULL").select(
        observing_night("observed_at").alias("night"),
        expr("coalesce(pointing, 'unknown') AS pointing"),
        expr(events_expr),
    )
    counts = (
        events.dropDuplicates()
        .groupBy("night", "pointing")
        .agg(
            expr("count_if(kind = 'upload') AS n_uploads"),
            expr("count_if(kind = 'exposure') AS n_exposures"),
            expr("count_if(late) AS n_late"),
        )
    )

    def write_totals(totals: DataFrame, _batch_id: int) -> None:
        save(totals, f"{output}/intake")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_totals)
    return writer.option("checkpointLocation", f"{output}/progress")


def read_intake(spark: SparkSession, output: str) -> DataFrame:
    return Table(spark, f"{output}/intake").load(SCHEMA)
