"""Byte-level BPE over overlapping chunks, so that long documents do not cause straggler tasks.

Each text is split into overlapping chunks, which are pre-tokenised independently. A scan that starts inside a
pre-token is misaligned at first, but the split pattern has no lookbehind, so it agrees with the previous chunk's
scan from their first shared boundary (the seam) onwards. The chunks are stitched at the seams, and then every
piece is encoded. The token ids are identical to those from a single pass over the whole text.
"""

import base64
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    bool_and,
    col,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    octet_length,
    sha2,
    transform,
    when,
    zeroifnull,
)

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from matchlake.llm.pre_tokens import PreTokeniser
from matchlake.llm.words import null_to_empty, to_valid_utf8
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.versions import deduplicate_by_key

register_pickle_by_value(__name__)

# The split pattern of GPT-2 style vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 400_000
# The end of a chunk can truncate a pre-token, or split it in two, as with 're.
_UNSTABLE_PIECE_COUNT = 2


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenisation split pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a file with one base64 token and its rank per line. Only the driver needs access to the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return one row (doc_id, ids) per row of `docs`, including duplicates. A null or empty text has no ids.

    Texts that fit in one chunk are encoded without a shuffle. Only the chunks of longer texts are shuffled, and
    duplicate texts share one set of chunks. Special token strings are encoded as ordinary text.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    splitter = PreTokeniser(vocabulary.pattern)
    encode = partial(_encode_pieces, splitter, vocabulary.ranks)
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    fits_one_chunk = octet_length("text") <= chunk_chars + overlap_chars
    encoded_short_docs = texts.filter(fits_one_chunk).select(
        "doc_id", encode(lit(0)).alias("ids")
    )
    long_docs = texts.filter(~fits_one_chunk).withColumn("digest", sha2("text", 256))

    chunk_schema = "digest string, chunk_no int, text string"
    chunks = long_docs.select("digest", "text").mapInArrow(
        partial(_split_into_chunks, chunk_chars, overlap_chars), chunk_schema
    )
    scanned_chunks = deduplicate_by_key(chunks, ["digest", "chunk_no"]).mapInArrow(
        partial(_find_boundaries, splitter, chunk_chars, overlap_chars),
        f"{chunk_schema}, head array<int>, tail array<int>",
    )
    segments = _stitch_chunks(scanned_chunks, chunk_chars).repartition(
        "digest", "stretch_no"
    )
    ids_by_digest = (
        segments.select("digest", "stretch_no", encode(col("look_ahead")).alias("ids"))
        .groupBy("digest")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(stretch_no, ids))).ids) AS ids"
            )
        )
    )
    return encoded_short_docs.unionByName(
        skew_safe_join(long_docs.drop("text"), ids_by_digest, ["digest"], "inner").drop(
            "digest"
        )
    )


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated raw bytes, since a token may end inside a multi-byte character.

    Null ids decode to empty bytes. Out-of-vocabulary ids, such as those of special tokens, are skipped.
    """
    tokens_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
    )
    # Casting between binary and string preserves the bytes, and the lookup table is constant-folded.
    tokens = from_json(lit(tokens_json), "array<binary>").cast("array<string>")
    return null_to_empty(
        array_join(transform(ids, lambda rank: get(tokens, rank)), "")
    ).cast("binary")


def _split_into_chunks(stride: int, overlap: int, batches: Batches) -> Batches:
    """Split each text into chunks, where consecutive chunks share `overlap` characters."""
    for batch in batches:
        for digest, text_scalar in zip(
            batch["digest"].to_pylist(), batch["text"], strict=True
        ):
            text = text_scalar.as_py()
            chunks = [
                text[start : start + stride + overlap]
                for start in range(0, max(len(text) - overlap, 1), stride)
            ]
            chunk_numbers = np.arange(len(chunks), dtype=np.int32)
            yield pa.record_batch(
                {
                    "digest": [digest] * len(chunks),
                    "chunk_no": chunk_numbers,
                    "text": chunks,
                }
            )


def _find_boundaries(
    splitter: PreTokeniser, stride: int, overlap: int, batches: Batches
) -> Batches:
    """Add `head` and `tail`: the pre-token start offsets in the chunk's two overlaps, relative to each overlap."""
    offsets_type = pa.list_(pa.int32())
    for batch in batches:
        heads, tails = [], []
        for text in batch["text"]:
            starts = [start for start, _ in splitter.spans(text.as_py())]
            heads.append([start for start in starts[:overlap] if start < overlap])
            tails.append(
                [
                    start - stride
                    for start in starts[-overlap:-_UNSTABLE_PIECE_COUNT]
                    if start >= stride
                ]
            )
        yield batch.append_column("head", pa.array(heads, offsets_type)).append_column(
            "tail", pa.array(tails, offsets_type)
        )


def _stitch_chunks(scanned_chunks: DataFrame, stride: int) -> DataFrame:
    """Stitch chunks into segments from one verified boundary to the next seam, plus `look_ahead` characters.

    If adjacent chunks share no boundary, because a pre-token is longer than the overlap, later seams cannot be
    verified and the rest of that text becomes a single segment.
    """
    doc_window = Window.partitionBy("digest").orderBy("chunk_no")
    first_shared_boundary = array_min(
        array_intersect("tail", lead("head").over(doc_window))
    )
    end_sql = f"if(seam IS NULL AND NOT is_last, {stride}, length(text))"
    return (
        scanned_chunks.withColumns(
            {
                "meeting": first_shared_boundary,
                "is_last": lead("chunk_no").over(doc_window).isNull(),
            }
        )
        .withColumn(
            "seam",
            when(bool_and(isnotnull("meeting")).over(doc_window), col("meeting")),
        )
        .withColumn("start", zeroifnull(lag("seam").over(doc_window)))
        .withColumn(
            "stretch_no",
            count("seam").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("part", expr(f"substring(text, start + 1, {end_sql} - start)"))
        .groupBy("digest", "stretch_no")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(chunk_no, part))).part, '') AS text"
            ),
            expr(f"zeroifnull(max(length(text) - {stride} - seam)) AS look_ahead"),
        )
    )


class _PieceIdCache(dict):
    """Cache of packed token ids by piece. A piece is BPE-encoded on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._merger = tiktoken.Encoding(
            "pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        self[piece] = packed_ids = array(
            "i", self._merger.encode_ordinary(piece)
        ).tobytes()
        return packed_ids


def _encode_pieces(
    splitter: PreTokeniser, ranks: dict[bytes, int], look_ahead: Column
) -> Column:
    """Return the token ids of the pieces of `text` that start before its last `look_ahead` characters."""

    @arrow_udf("array<int>")
    def encode_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        lookup_ids = None
        for texts, look_aheads in batches:
            lookup_ids = lookup_ids or _PieceIdCache(ranks).__getitem__
            for row_slice in iter_text_slices(texts):
                pieces_per_text = map(
                    splitter.pieces,
                    texts[row_slice].to_pylist(),
                    look_aheads[row_slice].to_pylist(),
                )
                packed_ids = [
                    b"".join(map(lookup_ids, pieces)) for pieces in pieces_per_text
                ]
                offsets = sizes_to_offsets([len(ids) // 4 for ids in packed_ids])
                yield to_list_array(
                    np.frombuffer(b"".join(packed_ids), np.int32), offsets
                )

    return encode_pieces("text", look_ahead)
