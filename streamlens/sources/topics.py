"""Topic records: reading captures or live topics, identity and byte decoding.

A topic record has the columns a streaming source gives it: ``msg_key`` and
``msg_value`` (bytes), ``topic``, ``partition_id``, ``log_offset`` and
``record_ts``. A record is identified by (topic, partition_id, log_offset);
captures may hold a record more than once, as exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "partition_id", "log_offset"]

RECORD_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


SPREAD_MIN_BYTES = 2 << 20


def _total_bytes(spark: SparkSession, files: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def few_large_files(df: DataFrame, min_partitions: int | None = None, min_bytes: int = SPREAD_MIN_BYTES) -> int:
    """How many tasks to spread a read over, or 0 when it is spread well enough.

    A Parquet row group is never split, so a capture stored as one file is
    scanned, parsed and cleaned by a single task. Reads of fewer files than
    ``min_partitions`` (default: the session's parallelism) but at least
    ``min_bytes`` gain from being dealt to more tasks. Inputs of many files need
    no extra shuffle, and for tiny ones a task is cheaper than a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    # The scan's split count is known from planning; only a read with few
    # splits (hence few files) has its files listed and sized on the driver.
    if df.rdd.getNumPartitions() >= target:
        return 0
    files = df.inputFiles()
    return target if len(files) < target and _total_bytes(df.sparkSession, files) >= min_bytes else 0


def spread_small_input(df: DataFrame) -> DataFrame:
    """Deal the rows of a read of few, large files round-robin to more tasks before any per-row work."""
    tasks = few_large_files(df)
    return df.repartition(tasks) if tasks else df


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a capture of topic records with the fixed record schema."""
    return spread_small_input(spark.read.schema(RECORD_SCHEMA).parquet(path))


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        spread_partitions: int = 0) -> DataFrame:
    """Read topic records as a stream from a folder (or glob) of capture files.

    A single capture file is streamed through a glob that matches it, since a
    file source watches folders. Reading adds no shuffle. To replay few large
    files, ``spread_partitions`` deals each micro-batch to so many tasks
    (``few_large_files`` tells how many help). A live Kafka source spreads by its
    topic partitions instead (``minPartitions``).
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        path = path + "*"
    stream = reader.parquet(path)
    return stream.repartition(spread_partitions) if spread_partitions else stream


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      options: dict | None = None) -> DataFrame:
    """Read a live Kafka topic as topic records (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
        F.col("partition").alias("partition_id"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("record_ts"))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalog; repeated rows of a product_id count once."""
    return (spread_small_input(spark.read.schema(PRODUCT_SCHEMA).parquet(path))
            .where(F.col("product_id").isNotNull())
            .distinct())


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one copy of each record identity.

    Copies of a record are identical, so every column derived from a record
    is identical across its copies and a plain ``distinct`` over the
    projected columns drops exactly the copies. Unlike ``dropDuplicates`` on
    the identity (which keeps ``first`` of each string column and so falls
    back to a sort-based aggregate), this is a hash aggregate with a
    map-side partial step. Callers project to the columns they need first,
    so the shuffle carries narrow rows. ``df`` must hold the identity columns.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return df.distinct()


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming one U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))
