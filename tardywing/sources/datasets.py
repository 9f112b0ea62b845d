"""Readers for the input tables, and writers for outputs that are fully overwritten on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tardywing.schemas import INPUT_SCHEMAS
from tardywing.sources.files import is_file

FILES_PER_BATCH = 1_000

# Row group size determines the Parquet writer's memory use and the smallest split that a task can read.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 << 20}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    The schema is inferred from the files. An explicit schema would fill a missing column with nulls,
    and the job would produce meaningless reports instead of failing.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that processes every new file, at most ``files_per_batch`` per micro-batch.

    By default Spark silently skips files modified more than a week before the newest one,
    which would drop late-arriving files that are moved into the folder.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream with its declared schema; files added to its folder are picked up."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[name])
        .parquet(path)
    )


def overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_csv(report: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path``, with a header and in the report's order, and read it back."""
    report.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return report.sparkSession.read.csv(
        path, schema=report.schema, header=True, escape='"'
    )
