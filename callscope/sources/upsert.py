"""A call table keyed by ``seq`` that takes upserts and deletes by key.

The table is Parquet in blocks of ``seq`` (``seq`` shifted right by ``BLOCK_BITS``).
A merge writes the blocks its batch touches to a new folder: their old rows, minus
the keys being replaced or deleted, plus the new rows. Then a new numbered file under
``_versions`` says where each block lies now, and readers follow the highest number.
A merge stopped at any point before that leaves the table as it was, and a repeated
batch leaves it unchanged. Folders of earlier versions stay, so running readers
finish; storage rules may expire them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.session import list_children, read_text_file, write_text_file
from callscope.sources.calls import dedupe_by_seq

BLOCK_BITS = 20
BLOCK = "seq_block"
#: True in the one row without values that keeps an emptied block readable.
MARKER = "_marker"


def _version(spark: SparkSession, target: str) -> tuple[int, dict[str, str]]:
    """The newest version's number and the folder of each of its blocks."""
    numbers = [int(name) for name in list_children(spark, f"{target}/_versions") if name.isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(read_text_file(spark, f"{target}/_versions/{max(numbers)}"))


def _read_blocks(spark: SparkSession, target: str, places: dict[str, str]) -> DataFrame:
    table = spark.read.parquet(*[f"{target}/{folder}/{BLOCK}={block}" for block, folder in places.items()])
    return table.filter(~F.col(MARKER)).drop(MARKER)


def merge_by_seq(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    deletes: DataFrame | None = None,
    block_bits: int = BLOCK_BITS,
) -> list[int]:
    """Upsert ``rows`` (one per seq after dropping copies) and delete ``deletes`` seqs.

    A seq in both is upserted. Returns the blocks that were written.
    """
    keys = rows.select("seq")
    rows = dedupe_by_seq(rows)
    if deletes is not None:
        keys = keys.union(deletes.select("seq"))
    block = F.shiftright(F.col("seq"), block_bits)
    touched = [r[0] for r in keys.select(block).distinct().collect()]
    if not touched:
        return []
    number, places = _version(spark, target)
    merged = rows
    old = {str(b): places[str(b)] for b in touched if str(b) in places}
    if old:
        kept = _read_blocks(spark, target, old).join(keys, "seq", "left_anti")
        merged = rows.unionByName(kept, allowMissingColumns=True)
    markers = spark.createDataFrame([(b, True) for b in touched], f"{BLOCK} bigint, {MARKER} boolean")
    folder = f"rows-{uuid.uuid4().hex}"
    (
        merged.withColumn(BLOCK, block.cast("bigint"))
        .withColumn(MARKER, F.lit(False))
        .unionByName(markers, allowMissingColumns=True)
        .repartition(BLOCK)
        .write.partitionBy(BLOCK)
        .parquet(f"{target}/{folder}")
    )
    places |= {str(b): folder for b in touched}
    write_text_file(spark, f"{target}/_versions/{number + 1}", json.dumps(places))
    return touched


def read_table(
    spark: SparkSession, target: str, blocks: list[int] | None = None, schema: StructType | None = None
) -> DataFrame:
    """The rows of the table's newest version (optionally only some blocks).

    A table, or a choice of blocks, that never received a row reads as empty with ``schema``.
    """
    _, places = _version(spark, target)
    if blocks is not None:
        places = {str(b): places[str(b)] for b in blocks if str(b) in places}
    if not places:
        if schema is None:
            raise FileNotFoundError(f"no table rows under {target}")
        return spark.createDataFrame([], schema)
    return _read_blocks(spark, target, places)
