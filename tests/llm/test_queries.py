"""End-to-end job tests on a full dataset, checked against reference libraries and plain Python."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from matchlake.llm import queries
from matchlake.llm.chat import END
from matchlake.llm.inputs import resolve_tokenizer_path
from matchlake.llm.recipe import load_byte_vocabulary
from tests.llm.support import (
    reference_components,
    reference_neighbours,
    reference_simhash,
    split_words,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_near_duplicate_groups(spark, folder, texts):
    simhashes = {
        doc_id: reference_simhash(text, 3) % 2**64 for doc_id, text in texts.items()
    }
    roots = reference_components(reference_neighbours(simhashes.values(), 3))
    canonical_ids = {}
    expected = [
        (doc_id, f"{simhash:016x}", canonical_ids.setdefault(roots[simhash], doc_id))
        for doc_id, simhash in simhashes.items()
    ]
    assert sorted(queries.group_near_duplicates(spark, folder).collect()) == expected


def test_source_mix_meets_targets(spark, folder, texts):
    rows = queries.mix_sources(spark, folder).collect()
    by_source = defaultdict(list)
    assert sorted(row[:2] for row in rows) == [
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    ]
    for row in rows:
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source_rows in by_source.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.02
        )


def test_byte_token_digests(spark, folder, texts):
    vocabulary = load_byte_vocabulary()
    reference_tokenizer = tiktoken.Encoding(
        "all",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.digest_byte_tokens(spark, folder).collect()) == expected


def test_token_file_checksums(spark, folder, texts):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.export_token_files(spark, folder).collect()) == expected


def test_nearest_vectors(spark, folder):
    rows = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    unit_vectors = {
        row["vec_id"]: row["embedding"] / np.linalg.norm(row["embedding"])
        for row in rows
        if row["embedding"]
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % 50 == 0
        for vec_id in sorted(
            unit_vectors.keys() - {query_id},
            key=lambda other_id: -unit_vectors[query_id] @ unit_vectors[other_id],
        )[:5]
    }
    actual = queries.find_nearest_vectors(spark, folder).collect()
    assert (
        len(actual) == len(ground_truth)
        and np.mean([(row.query_id, row.vec_id) in ground_truth for row in actual])
        >= 0.9
    )
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )
        for row in actual
    )


def test_loss_mask_covers_each_non_system_message_once(spark, folder):
    messages = {
        tuple(row.values())
        for row in pq.read_table(f"{folder}/conversations.parquet").to_pylist()
    }
    expected = [
        (conv_id, role, (text or "") + END)
        for conv_id, _, role, text in messages
        if role not in (None, "system")
    ]
    chats = queries.format_chats(spark, folder).collect()
    assert sorted(
        (*chat[:2], chat.text[start:end]) for chat in chats for start, end in chat.mask
    ) == sorted(expected)
