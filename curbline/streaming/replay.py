"""Backfill a streaming job from a stored table."""

from pyspark.sql import DataFrame

from curbline.sources.hadoop import FileStore
from curbline.sources.parts import split_into_batches
from curbline.streaming.job import StreamJob


def replay(
    df: DataFrame, job: StreamJob, work_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay a DataFrame through a job as a file stream and return the job's output.

    The rows are split into ``n_batches`` batches, and the job is restarted for each one, like a
    scheduled consumer. ``work_dir`` holds the batch files and must be a new directory.
    """
    spark = df.sparkSession
    file_store = FileStore(spark, work_dir)
    input_dir = f"{work_dir}/inbox"
    file_store.make_folder(input_dir)
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    for batch_id, batch_path in enumerate(
        split_into_batches(df, f"{work_dir}/waiting", n_batches)
    ):
        file_store.move(batch_path, f"{input_dir}/delivery-{batch_id}")
        job.start(stream_df).awaitTermination()
    return job.read()
