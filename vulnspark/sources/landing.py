"""The landing folder: one JSON file per fetched page, at ``run_id=<run>/page-<offset>.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.functions.conversions import time_literal
from vulnspark.session import session_settings
from vulnspark.sources import files

_PAGE_PATH_PATTERN = r"/run_id=(-?[0-9]+)/page-(-?[0-9]+)\.json\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "page-*.json"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land_pages(pages_df: DataFrame, folder: str) -> None:
    """Write the raw body of every successfully fetched page to its own file.

    Spark's writers choose their own file names, so tasks write through PyArrow's file system API.
    Each file is written to a temporary path and renamed once complete, so readers never see a
    partial page and task retries are idempotent.
    """
    spark = pages_df.sparkSession
    files.make_folder(spark, folder)
    uri = files.qualify_path(spark, folder).replace("s3a://", "s3://", 1)

    def write_files(batches):
        import uuid

        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for run_id, start_index, body in zip(*batch.columns):
                run_folder = f"{root}/run_id={run_id}"
                temp_path = f"{run_folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(run_folder)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, f"{run_folder}/page-{start_index}.json")
            yield batch.drop_columns("body")

    (
        pages_df.filter((F.col("status_code") == 200) & F.col("body").isNotNull())
        .select("run_id", "start_index", "body")
        .dropDuplicates(["run_id", "start_index"])
        .mapInArrow(write_files, "run_id bigint, start_index bigint")
        .write.format("noop")
        .mode("append")
        .save()
    )


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as pages. A zero-byte file becomes a page with an empty body."""
    # Cap the listing parallelism; by default Spark would launch one task per run folder.
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        files_df = _with_file_metadata(
            spark.read.load(folder, "binaryFile", **_READ_OPTIONS)
        )
    # Spark lists empty files but skips them when scanning. Neither action here opens a file.
    listed_uris = files_df.inputFiles()
    if len(listed_uris) > files_df.count():
        relative_path = F.substring_index("uri", "/", -2).alias("name")
        listed_df = (
            spark.createDataFrame(listed_uris, "string")
            .toDF("uri")
            .select("uri", relative_path)
        )
        skipped_df = listed_df.join(
            files_df.select(relative_path), "name", "left_anti"
        ).select("uri")
        empty_files = [
            (uri, files.get_modification_time(spark, uri), "")
            for (uri,) in skipped_df.collect()
        ]
        files_df = files_df.union(spark.createDataFrame(empty_files, files_df.schema))
    return _files_to_pages(files_df)


def stream_landed_pages(
    spark: SparkSession, folder: str, pages_per_batch: int
) -> DataFrame:
    """Read a landing folder as a stream of pages. Spark skips zero-byte files."""
    reader = spark.readStream.option("maxFilesPerTrigger", pages_per_batch)
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return _files_to_pages(
        _with_file_metadata(
            reader.load(folder, "binaryFile", _FILE_SCHEMA, **_READ_OPTIONS)
        )
    )


def _with_file_metadata(binary_df: DataFrame) -> DataFrame:
    """Select each file's URI, modification time and body.

    The URI comes from ``_metadata``, so filters on run or offset prune files without reading them.
    """
    return binary_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.unix_seconds("modificationTime").alias("seconds"),
        F.col("content").cast("string").alias("body"),
    )


def _files_to_pages(files_df: DataFrame) -> DataFrame:
    """Parse the run and offset from each path, and use the modification time as the fetch time."""
    since_epoch = F.col("seconds").cast("interval second")
    return files_df.filter(F.col("uri").rlike(_PAGE_PATH_PATTERN)).select(
        F.regexp_extract("uri", _PAGE_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("run_id"),
        F.regexp_extract("uri", _PAGE_PATH_PATTERN, 2)
        .try_cast("bigint")
        .alias("start_index"),
        (time_literal("1970-01-01") + since_epoch).alias("fetched_at"),
        F.lit(200).alias("status_code"),
        "body",
    )
