"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

See Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021). Only the
centroids and their graph are held in memory. The posting lists are materialized to shared storage, with lists
of nearby centroids grouped into shards, and queries are shuffled to the shards they probe.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    Batches,
    to_list_array,
    unpack_list_array,
    offsets_to_segment_ids,
)
from matchlake.llm.centroids import NO_LIST, CentroidGraph, SearchParams
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize

register_pickle_by_value(__name__)

_LISTS_PER_SHARD = 64
_ROWS_PER_BATCH = 2048
_ROUTED_SCHEMA = "vec_id bigint, embedding array<double>, shard int, lists array<int>"
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Matrix products round differently from the final cosine, so only prune candidates clearly below the threshold.
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """An ANN index. `postings` stores each `distinct` vector under its smallest id; `copies` maps that id to its duplicates."""

    graph: CentroidGraph
    distinct: DataFrame
    postings: DataFrame
    copies: DataFrame


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) rows, dropping null ids, null or zero vectors, and vectors with null or non-finite values."""
    is_finite_nonzero = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    return typed.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}")


def build_index(
    vectors: DataFrame,
    list_size: int = 64,
    max_replicas: int = 8,
    replica_ratio: float = 1.3,
    sample_size: int = 65_536,
) -> VectorIndex:
    """Index the rows that pass `filter_valid_vectors`. Shorter vectors are zero-padded and duplicate rows count once.

    Centroids are fitted on at most `sample_size` distinct vectors. There is one centroid per `list_size` vectors,
    capped at one per 8 sampled vectors to bound task memory; beyond that cap the posting lists grow longer.
    """
    valid_vectors = filter_valid_vectors(vectors)
    distinct = materialize(
        valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("rows")
        )
    )
    count, dimensions = distinct.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    sample = (
        _to_normalized_matrix(
            _sample_vectors(distinct, count, sample_size)["embedding"], dimensions
        )
        if count
        else np.ones((1, 1))
    )
    num_lists = max(min(math.ceil(count / list_size), len(sample) // 8), 1)
    graph = CentroidGraph.fit(
        sample.astype(np.float32), num_lists, max_replicas, replica_ratio
    )

    duplicated = distinct.filter("rows > 1").selectExpr(
        "embedding", "vec_id AS original_id"
    )
    copies = skew_safe_join(valid_vectors, duplicated, ["embedding"], "inner").filter(
        "vec_id != original_id"
    )
    distinct = distinct.select("vec_id", "embedding")
    postings = materialize(
        distinct.mapInArrow(partial(_assign_posting_lists, graph), _ROUTED_SCHEMA)
    )
    return VectorIndex(
        graph, distinct, postings, copies.select("original_id", "vec_id").distinct()
    )


def calibrate_search_params(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> tuple[SearchParams, float]:
    """Return the tightest search parameters that meet `target_recall` on a query sample, and the measured recall.

    Ground truth for the sample comes from one brute-force pass over the index. A neighbour is found if and only
    if one of its posting lists is probed, so all candidate parameters can be evaluated without another pass.
    """
    graph = index.graph
    valid_queries = filter_valid_vectors(queries)
    sample = _sample_vectors(valid_queries, valid_queries.count(), sample_size)
    query_matrix = _to_normalized_matrix(sample["embedding"], graph.centroids.shape[1])
    scored = index.distinct.mapInArrow(
        partial(_brute_force_search, graph, sample, k),
        f"{_SCORED_SCHEMA}, lists array<int>",
    )
    ground_truth = _select_top_k(scored, k).select("query_id", "lists").collect()
    beam_width = 8
    while ground_truth:
        ratios = [
            dict(zip(*graph.search(query, beam_width), strict=True))
            for query in query_matrix
        ]
        required_ratios = np.sort(
            [
                min(ratios[query_idx].get(list_id, np.inf) for list_id in list_ids)
                for query_idx, list_ids in ground_truth
            ]
        )
        # The beam's recall must exceed the target so that the ratio, not the beam width, is the limiting factor.
        if np.isfinite(required_ratios).mean() >= (
            1 + target_recall
        ) / 2 or beam_width >= len(graph.centroids):
            ratio = float(
                np.quantile(required_ratios, target_recall, method="higher")
            ) * (1 + 1e-6)
            return SearchParams(beam_width, ratio), float(
                np.mean(required_ratios <= ratio)
            )
        beam_width += beam_width // 2
    return SearchParams(beam_width, np.inf), 1.0


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    reach: SearchParams,
    page_rows: int = 8192,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each valid query as (query_id, rank, vec_id, score) rows.

    Ties go to the smaller id, and a query never matches the row with its own id. `score` is the double-precision
    cosine similarity of the original vectors. Each task compares about `page_rows` postings with a quarter as many
    queries, regardless of posting list length or query skew. The result is empty if the index or `queries` is.
    """
    probes = materialize(
        filter_valid_vectors(queries).mapInArrow(
            partial(_route_queries, index.graph, reach), _ROUTED_SCHEMA
        )
    )
    num_pages = _count_parts_per_shard(index.postings, page_rows)
    num_blocks = _count_parts_per_shard(probes, max(page_rows // 4, 1))
    # Fetch k + 1 candidates because the query's own vector may be among them.
    scored = (
        _salt_and_replicate(probes, "block", num_blocks, "page", num_pages)
        .cogroup(
            _salt_and_replicate(index.postings, "page", num_pages, "block", num_blocks)
        )
        .applyInArrow(
            lambda query_block, posting_page: _scan_posting_lists(
                query_block, posting_page, k + 1
            ),
            _SCORED_SCHEMA,
        )
    )
    originals = _select_top_k(scored.distinct(), k + 1).withColumnRenamed(
        "vec_id", "original_id"
    )
    copy_rank = row_number().over(Window.partitionBy("original_id").orderBy("vec_id"))
    first_copies = index.copies.withColumn("copy_no", copy_rank).filter(
        col("copy_no") <= k
    )
    copies_by_original = first_copies.groupBy("original_id").agg(
        collect_list("vec_id").alias("copy_ids")
    )
    expanded = skew_safe_join(
        originals, copies_by_original, ["original_id"]
    ).selectExpr(
        "query_id",
        "explode(array_append(coalesce(copy_ids, array()), original_id)) AS vec_id",
        "score",
    )
    return _select_top_k(expanded.filter("vec_id != query_id"), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _sample_vectors(
    vectors: DataFrame, total_rows: int, sample_size: int
) -> pa.RecordBatch:
    """Sample at most `sample_size` rows, independent of partitioning. Pre-filtering limits the data sent to the sort."""
    sample_key = pmod(xxhash64("vec_id"), lit(max(total_rows, 1)))
    table = (
        vectors.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .select("vec_id", "embedding")
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scored.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _count_parts_per_shard(routed: DataFrame, rows_per_part: int) -> Column:
    """Return the number of parts each row's shard is split into. The centroid cap keeps shard counts safe to collect."""
    shard_sizes = dict(routed.groupBy("shard").count().collect())
    part_counts = [
        math.ceil(shard_sizes.get(shard, 1) / rows_per_part)
        for shard in range(max(shard_sizes, default=0) + 1)
    ]
    return coalesce(get(lit(part_counts), col("shard")), lit(1))


def _salt_and_replicate(
    routed: DataFrame,
    salt_col: str,
    num_salts: Column,
    replica_col: str,
    num_replicas: Column,
) -> GroupedData:
    """Salt each row by id, replicate it for every salt value of the other side, and group by shard and both salts."""
    return (
        routed.withColumn(salt_col, pmod(F.hash("vec_id"), num_salts))
        .withColumn(replica_col, explode(sequence(lit(0), num_replicas - 1)))
        .groupBy("shard", "page", "block")
    )


def _to_scaled_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack the vectors into a matrix, scaling each by a power of two to prevent overflow without changing cosines."""
    values, offsets = unpack_list_array(embeddings)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _to_normalized_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, dimensions)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :dimensions]


def _route_to_shards(
    batch: pa.RecordBatch, rows: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    """Emit one row per (vector, shard) pair, with the vector's posting list ids in that shard."""
    order = np.lexsort((list_ids, rows))
    rows = rows[order]
    list_ids = list_ids[order].astype(np.int32)
    shards = list_ids // _LISTS_PER_SHARD
    starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(shards, prepend=-1) != 0)
    )
    routed = batch.take(rows[starts]).append_column("shard", pa.array(shards[starts]))
    return routed.append_column(
        "lists", to_list_array(list_ids, np.append(starts, len(list_ids)))
    )


def _slice_batches(batches: Batches, max_rows: int) -> Batches:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _assign_posting_lists(graph: CentroidGraph, batches: Batches) -> Batches:
    for batch in _slice_batches(batches, _ROWS_PER_BATCH):
        list_ids = graph.lists_of(
            _to_normalized_matrix(batch["embedding"], graph.centroids.shape[1])
        )
        yield _route_to_shards(
            batch, np.nonzero(list_ids != NO_LIST)[0], list_ids[list_ids != NO_LIST]
        )


def _route_queries(
    graph: CentroidGraph, reach: SearchParams, batches: Batches
) -> Batches:
    for batch in _slice_batches(batches, _ROWS_PER_BATCH // 16):
        probed_lists = [
            graph.probe(query, reach)
            for query in _to_normalized_matrix(
                batch["embedding"], graph.centroids.shape[1]
            )
        ]
        yield _route_to_shards(
            batch,
            np.repeat(np.arange(len(batch)), list(map(len, probed_lists))),
            np.concatenate(probed_lists),
        )


def _get_top_k_threshold(scores: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(scores, -k, axis=1)[:, -k] - _SCORE_TOLERANCE
        if scores.shape[1] >= k
        else np.full(len(scores), -2.0)
    )


def _brute_force_search(
    graph: CentroidGraph, sample: pa.RecordBatch, k: int, batches: Batches
) -> Batches:
    """Yield the top `k` vectors per batch for each sampled query. `query_id` is the query's position in the sample."""
    query_matrix = _to_normalized_matrix(sample["embedding"], graph.centroids.shape[1])
    for batch in _slice_batches(batches, 4 * _ROWS_PER_BATCH):
        vectors = _to_normalized_matrix(batch["embedding"], query_matrix.shape[1])
        ids = batch["vec_id"].to_numpy()
        scores = np.where(
            sample["vec_id"].to_numpy()[:, None] == ids,
            -np.inf,
            query_matrix @ vectors.T,
        )
        query_idx, vector_idx = np.nonzero(
            np.isfinite(scores) & (scores >= _get_top_k_threshold(scores, k)[:, None])
        )
        list_ids = pa.array(
            list(graph.lists_of(vectors[vector_idx])), pa.list_(pa.int32())
        )
        yield pa.record_batch(
            {
                "query_id": query_idx,
                "vec_id": ids[vector_idx],
                "score": scores[query_idx, vector_idx],
                "lists": list_ids,
            }
        )


def _scan_posting_lists(
    query_block: pa.Table, posting_page: pa.Table, k: int
) -> pa.Table:
    """Return each query's top `k` vectors from the posting lists it probes within one page."""
    embeddings = pa.concat_arrays(
        [
            table["embedding"].combine_chunks()
            for table in (query_block, posting_page)
            if len(table)
        ]
    )
    vectors = _to_scaled_matrix(embeddings, 1)
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    ids = np.concatenate(
        [query_block["vec_id"].to_numpy(), posting_page["vec_id"].to_numpy()]
    )
    probed_lists, query_offsets = unpack_list_array(
        query_block["lists"].combine_chunks()
    )
    posting_lists, vector_offsets = unpack_list_array(
        posting_page["lists"].combine_chunks()
    )
    query_rows = offsets_to_segment_ids(query_offsets)
    vector_rows = offsets_to_segment_ids(vector_offsets) + len(query_block)

    thresholds = np.full(len(query_block), -2.0)
    pair_keys = [np.zeros(0, np.int64)]
    for list_id in np.intersect1d(probed_lists, posting_lists):
        queries = query_rows[probed_lists == list_id]
        candidates = vector_rows[posting_lists == list_id]
        scores = unit_vectors[queries] @ unit_vectors[candidates].T
        thresholds[queries] = np.maximum(
            thresholds[queries], _get_top_k_threshold(scores, k)
        )
        query_idx, candidate_idx = np.nonzero(scores >= thresholds[queries, None])
        pair_keys.append(queries[query_idx] * len(ids) + candidates[candidate_idx])
    query_idx, candidate_idx = np.divmod(np.unique(np.concatenate(pair_keys)), len(ids))

    chunks = (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(query_idx) + 1, _ROWS_PER_BATCH)
    )
    dot_products = np.concatenate(
        [
            (vectors[query_idx[chunk]] * vectors[candidate_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    cosines = dot_products / (norms[query_idx] * norms[candidate_idx])
    order = np.lexsort((ids[candidate_idx], -cosines, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": ids[query_idx[top_k]],
            "vec_id": ids[candidate_idx[top_k]],
            "score": cosines[top_k],
        }
    )
