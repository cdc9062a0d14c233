"""Read and write token ids as flat binary files that a training job can memory-map.

    <folder>/<shard>.bin    token ids for a range of documents, as little-endian unsigned integers of 2 or 4 bytes
    <folder>/<shard>.idx    each document's start offset plus the final end offset, as unsigned 64-bit integers
    <folder>/<shard>.ids    document ids, as signed 64-bit integers
    <folder>/manifest/      Parquet: one row per shard with its sizes and `base`, the token count of all prior shards

Each task attempt writes to unique file names, and only files listed in the manifest are read. Losing an
executor therefore causes a retry but never exposes a partial shard. Tasks access the folder through Arrow
filesystems: mounted directories are memory-mapped, while HDFS, S3, GCS and Azure use range reads.
"""

import uuid
from collections.abc import Callable
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, substring, zeroifnull

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    Batches,
    to_binary_array,
    iter_row_slices,
    iter_text_slices,
)
from matchlake.llm.word_encoder import Encoder, TokenizerFile
from matchlake.llm.words import to_valid_utf8
from matchlake.sources.filesystem import Location
from matchlake.sources.scratch import materialize

register_pickle_by_value(__name__)

_SHARD_SCHEMA = "shard_no bigint, name string, id_bytes bigint, n_documents bigint, n_unnamed bigint, n_tokens bigint"
_TEXT_BYTES_PER_BATCH = 1 << 23
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    shard_bytes: int = 1 << 28,
) -> DataFrame:
    """Tokenize each row's full text, append `end_id`, write the tokens in `doc_id` order, and return the manifest.

    Each shard holds about `shard_bytes` of text, or less so that shards divide evenly across cores. A null or
    empty text is written as just `end_id`. Rows with duplicate ids are all written, ordered by text, and null ids
    sort first. Empty input produces an empty manifest. Raises `FileExistsError` if `folder` already has a manifest.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} holds token files already")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("The end id must be an unsigned 32-bit integer")
    Location(spark, folder).create_folder()
    id_bytes = 2 if max(tokenizer.highest_id, end_id) < 1 << 16 else 4
    texts = docs.select(
        col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    num_cores = spark.sparkContext.defaultParallelism
    shards_per_core = (
        docs.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
        // (shard_bytes * num_cores)
        + 1
    )
    write_partition = partial(
        _write_shards, Location(spark, folder).arrow_uri(), tokenizer, end_id, id_bytes
    )
    shards = materialize(
        texts.repartitionByRange(
            shards_per_core * num_cores, "doc_id", substring("text", 1, 64)
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard_no", spark_partition_id())
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    preceding_window = Window.orderBy("shard_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards.withColumn(
        "base", zeroifnull(F.sum("n_tokens").over(preceding_window))
    ).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row (doc_id, start, n_tokens, tokens) per stored document.

    `start` is the document's global token offset. `tokens` holds its token ids as little-endian unsigned
    32-bit integers, regardless of their width on disk.
    """
    manifest = _read_manifest(spark, folder)
    read_partition = partial(_read_shards, Location(spark, folder).arrow_uri())
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard_no")
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


def _write_shards(
    uri: str, tokenizer: TokenizerFile, end_id: int, id_bytes: int, batches: Batches
) -> Batches:
    for shard_no, shard_batches in groupby(
        batches, key=lambda batch: batch["shard_no"][0].as_py()
    ):
        name = f"{shard_no:06d}-{uuid.uuid4().hex}"
        counts = _write_shard(
            f"{uri}/{name}", tokenizer.encoder(), end_id, id_bytes, shard_batches
        )
        yield pa.RecordBatch.from_pylist(
            [{"shard_no": shard_no, "name": name, "id_bytes": id_bytes, **counts}]
        )
    # The Python worker is reused and would otherwise hold on to the memory from the encoder's word cache.
    pa.default_memory_pool().release_unused()


def _write_shard(
    uri: str, encode: Encoder, end_id: int, id_bytes: int, batches: Batches
) -> dict[str, int]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    counts = {"n_documents": 0, "n_unnamed": 0, "n_tokens": 0}
    with (
        filesystem.open_output_stream(f"{path}.bin") as token_file,
        filesystem.open_output_stream(f"{path}.idx") as index_file,
        filesystem.open_output_stream(f"{path}.ids") as doc_id_file,
    ):
        index_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            counts["n_documents"] += len(batch)
            counts["n_unnamed"] += batch["doc_id"].null_count
            for chunk in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                token_ids, offsets = encode(batch["text"][chunk])
                end_offsets = offsets[1:] + np.arange(1, len(offsets))
                token_file.write(
                    np.insert(token_ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
                )
                index_file.write((counts["n_tokens"] + end_offsets).astype("<u8"))
                counts["n_tokens"] += int(end_offsets[-1])
    return counts


def _read_shards(uri: str, batches: Batches) -> Batches:
    filesystem, root = fs.FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(open_file, f"{root}/{shard['name']}", shard)


def _read_shard(
    open_file: Callable[[str], pa.NativeFile], path: str, shard: dict
) -> Batches:
    id_bytes = shard["id_bytes"]
    with (
        open_file(f"{path}.bin") as token_file,
        open_file(f"{path}.idx") as index_file,
        open_file(f"{path}.ids") as doc_id_file,
    ):
        offsets = np.frombuffer(index_file.read_buffer(), "<u8").astype(np.int64)
        if (
            len(offsets) != shard["n_documents"] + 1
            or token_file.size() != shard["n_tokens"] * id_bytes
        ):
            raise OSError(
                f"The files of {path} do not have the sizes that the manifest states"
            )
        null_doc_ids = pa.nulls(shard["n_unnamed"], pa.int64())
        doc_ids = pa.concat_arrays(
            [null_doc_ids, pa.array(np.frombuffer(doc_id_file.read_buffer(), "<i8"))]
        )
        for chunk in iter_row_slices(offsets, _IDS_PER_BATCH):
            starts = offsets[chunk.start : chunk.stop + 1]
            token_ids = np.frombuffer(
                token_file.read_buffer((starts[-1] - starts[0]) * id_bytes),
                f"<u{id_bytes}",
            )
            columns = {
                "doc_id": doc_ids[chunk],
                "start": shard["base"] + starts[:-1],
                "n_tokens": np.diff(starts),
            }
            yield pa.record_batch(
                {
                    **columns,
                    "tokens": to_binary_array(
                        token_ids.astype("<u4"), starts - starts[0]
                    ),
                }
            )
