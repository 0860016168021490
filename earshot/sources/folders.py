"""Readers for directories of raw files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.storage.workspace import stage

# By default, Spark starts a task for every 32 small files, and each task writes a tiny file.
FILES_PER_TASK = 2_000
COMPRESSED_EXTENSIONS = ("bz2", "deflate", "gz")


def file_name(encoded_name_expr: str = "_metadata.file_name") -> Column:
    """Return each row's source file name as `file_name`, with Spark's percent-encoding decoded."""
    return F.expr(f"url_decode(replace({encoded_name_expr}, '+', '%2B')) AS file_name")


def read_whole_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `file_name` and `body` from a directory of small, optionally compressed UTF-8 files.

    Spark lists empty files but does not scan them. They are added back from the file listing,
    because an empty file is a failed download that must be reported. A file that cannot be
    decompressed is also treated as empty.
    """
    scan = spark.read.format("binaryFile").load(input_dir)
    listed_files, num_files = _list_input_files(scan)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_files // FILES_PER_TASK
    )
    non_empty_files = scan.select(
        file_name(), F.col("content").cast("string").alias("body")
    ).coalesce(num_partitions)
    is_compressed = F.col("file_name").rlike(
        rf"\.({'|'.join(COMPRESSED_EXTENSIONS)})\z"
    )
    if not listed_files.filter(is_compressed).isEmpty():
        decompressed_files = stage(
            _read_compressed_files(spark, input_dir).coalesce(num_partitions)
        )
        non_empty_files = non_empty_files.filter(~is_compressed).union(
            decompressed_files
        )
    empty_files = listed_files.join(
        non_empty_files.select("file_name"), "file_name", "left_anti"
    )
    return non_empty_files.union(empty_files.withColumn("body", F.lit("")))


def _read_compressed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    pattern = "*.{" + ",".join(COMPRESSED_EXTENSIONS) + "}"
    reader = spark.read.options(pathGlobFilter=pattern, ignoreCorruptFiles=True)
    return reader.text(input_dir, wholetext=True).select(
        file_name(), F.col("value").alias("body")
    )


def _list_input_files(scan: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of the scan's input file names, built in the JVM, and the file count."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_names = DataFrame(java_dataset.toDF(), spark).select(
        file_name("substring_index(value, '/', -1)")
    )
    return file_names, paths.size()
