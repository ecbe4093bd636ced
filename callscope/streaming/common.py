"""Shared pieces of the streaming jobs: seq-ordered file sources, dedupe and what earlier batches left.

Sources are folders of Parquet files that arrive in ascending ``seq``
(``maxFilesPerTrigger`` files per micro-batch, oldest first). Copies of a row
share its ``seq``. Jobs that depend on the order need only the largest ``seq`` of
earlier batches to know them: a row that isn't beyond it has come before.
Others use Spark's streaming dedupe keyed on ``seq`` (:func:`drop_copies`). Its state
keeps every ``seq``, so a row counts however late it arrives and a copy never does. For
long logs give the session the RocksDB state store, which keeps state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callscope.session import list_children


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of ``source`` in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def drop_copies(stream: DataFrame) -> DataFrame:
    """Keep the first row per ``seq``."""
    return stream.dropDuplicates(["seq"])


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """What the newest batch before ``batch_id`` left in ``folder``, so that a batch run again starts from the same state."""
    batches = [int(n.split("=")[1]) for n in list_children(spark, folder) if n.startswith("batch=") and n[6:].isdigit()]
    earlier = [b for b in batches if b < batch_id]
    return f"{folder}/batch={max(earlier)}" if earlier else None


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
