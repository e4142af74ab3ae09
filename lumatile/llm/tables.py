"""Reader for corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lumatile.session import set_defaults, tune_session
from lumatile.sources.tables import table_path

# Text lengths vary by many orders of magnitude, so keep batches small.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `embeddings` or `conversations` table."""
    return set_defaults(tune_session(spark), BATCH_SETTINGS).read.parquet(
        table_path(folder, name)
    )
