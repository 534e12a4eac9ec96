"""Write and read a tokenized corpus as plane-compressed shard files.

The output folder contains ``shards/*.planes`` (see ``plane_file``) and the Parquet index table
``documents``, with one row per document: ``doc_id``, ``start`` (its global token offset),
``n_tokens``, its shard ``file`` and its ``position`` within that file.

Each task attempt writes to a unique file, and only successful attempts are recorded in the index.
A lost executor can therefore leave an orphan file behind, but cannot corrupt the data.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlens.llm.columns import sanitize_text
from deedlens.llm.plane_file import PlaneReader, PlaneWriter
from deedlens.llm.strings import sizes_to_offsets, batch_by_bytes, release_memory
from deedlens.llm.vocabulary import Vocabulary, make_encoder_provider
from deedlens.operators.joins import lookup_join
from deedlens.operators.ordering import with_running_total
from deedlens.scratch import materialize, stage
from deedlens.sources import files

# Approximate number of token IDs decoded per read task, and per Arrow batch returned to Spark.
_IDS_PER_TASK = 2**26
_IDS_PER_BATCH = 2**20


def write_token_planes(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_ids: int = 65_536,
    plane_bits: int = 8,
    shard_bytes: int = 128 * 2**20,
) -> None:
    """Tokenize each text, append ``end_id`` and write the IDs to a new folder in ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Each shard covers about ``shard_bytes``
    of text, or less if needed to use all cores.

    Null or empty text is written as ``end_id`` alone, and long texts span multiple blocks. Rows
    with a duplicate ``doc_id`` are all written, ordered by text hash; a null ``doc_id`` sorts last.
    Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    if plane_bits not in (1, 8) or block_ids < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "plane_bits must be 1 or 8, block_ids positive and end_id a uint32"
        )
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    shards_uri = _shards_uri(spark, folder)
    get_encoder = make_encoder_provider(vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        encoder = get_encoder()
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:07}-{uuid.uuid4().hex}.planes"
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            id_bits = max(encoder.tokenizer.size - 1, end_id).bit_length()
            writer = PlaneWriter(stream, id_bits, block_ids, plane_bits)
            while batch is not None:
                position, size_chunks = writer.size, []
                for texts in batch_by_bytes(batch["text"], 2 * vocabulary.batch_bytes):
                    ids, lengths = encoder.ids(texts)
                    writer.append(np.insert(ids, np.cumsum(lengths), end_id))
                    size_chunks.append(lengths + 1)
                release_memory()
                sizes = np.concatenate(size_chunks)
                spans = {
                    "position": position + sizes_to_offsets(sizes)[:-1],
                    "n_tokens": sizes,
                }
                shard_columns = {
                    "shard": [shard_id] * len(batch),
                    "file": [file_name] * len(batch),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **spans, **shard_columns}
                )
                batch = next(batches, None)
            writer.finish()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, position bigint, n_tokens bigint, shard bigint, file string"
    )
    doc_locations = stage(
        _sort_by_doc_id(docs, shard_bytes).mapInArrow(write_shard, schema)
    )
    shard_sizes = doc_locations.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shard_offsets = materialize(with_running_total(shard_sizes, [], "shard", "ids"))
    index = lookup_join(doc_locations, shard_offsets, ["shard"]).selectExpr(
        "doc_id", "weight_before + position AS start", "n_tokens", "file", "position"
    )
    index.write.parquet(files.join(folder, "documents"))


def read_token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and decoded ``ids``.

    ``ids`` is a binary column of little-endian uint32 token IDs, including the end token.
    """
    shards_uri = _shards_uri(spark, folder)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        index_batches = chain.from_iterable(map(_iter_index_batches, batches))
        for file_name, file_batches in groupby(
            index_batches, lambda b: b["file"][0].as_py()
        ):
            with fs.open_input_file(f"{path}/{file_name}") as file:
                reader = PlaneReader(file)
                for batch in file_batches:
                    spans = zip(
                        batch["position"].to_pylist(), batch["n_tokens"].to_pylist()
                    )
                    ids = pa.array(
                        [reader.read(*span).tobytes() for span in spans], pa.binary()
                    )
                    yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", ids
                    )

    index = spark.read.parquet(files.join(folder, "documents"))
    num_partitions = _task_count(
        spark, index.agg(F.sum("n_tokens")).first()[0], _IDS_PER_TASK
    )
    schema = index.select("doc_id", "start", "n_tokens").schema.add("ids", "binary")
    sorted_index = index.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_index.mapInArrow(read_documents, schema)


def _sort_by_doc_id(docs: DataFrame, shard_bytes: int) -> DataFrame:
    df = docs.select("doc_id", sanitize_text().alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    # Use the source partition as the final tiebreaker so large runs of duplicates are split too.
    keyed = df.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    order = [F.asc_nulls_last("doc_id"), "hash", "origin"]
    sharded = keyed.repartitionByRange(
        _task_count(docs.sparkSession, n_bytes, shard_bytes), *order
    )
    return sharded.sortWithinPartitions(*order).select(df.columns)


def _task_count(spark: SparkSession, total_size: int | None, size_per_task: int) -> int:
    """Return a task count that covers ``total_size`` and is a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * ((total_size or 0) // (size_per_task * cores) + 1)


def _iter_index_batches(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive index rows that share a file and a position bucket."""
    buckets = index["position"].to_numpy() // _IDS_PER_BATCH
    offset = 0
    for _, rows in groupby(zip(index["file"].to_pylist(), buckets.tolist())):
        num_rows = len(list(rows))
        yield index.slice(offset, num_rows)
        offset += num_rows


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return an Arrow-compatible URI for the shards on a shared disk, HDFS or an object store.

    A path without a scheme resolves to the cluster's default file system, not the task's local one.
    """
    fs, path = files.resolve_hadoop_path(spark, files.join(folder, "shards"))
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())
