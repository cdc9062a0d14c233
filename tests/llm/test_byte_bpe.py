"""Tests that chunked BPE encoding matches single-pass encoding and that decoding restores the original bytes."""

import random
import subprocess
import sys

import pytest
import tiktoken
from pyspark import cloudpickle

from matchlake.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_token_ids,
    encode_documents,
)
from matchlake.llm.pre_tokens import PreTokeniser
from matchlake.llm.recipe import load_byte_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

# Splits digits into groups of three, so scans starting at different offsets in a long number may never realign.
GROUPED_DIGITS_PATTERN = SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")


def generate_edge_case_texts():
    """Generate synthetic texts with contractions, whitespace and long runs at every kind of chunk boundary."""
    rng = random.Random(0)
    fragments = [
        "'",
        "'re",
        "'ll",
        "s",
        "re",
        " ",
        " ",
        "\n",
        "\n\n",
        "a",
        "é",
        "🏏",
        "1",
        "!",
    ]
    fragments += [" " * 12, "z" * 25, "7" * 31]
    return [
        "".join(rng.choices(fragments[: rng.choice([14, 17])], k=rng.randint(1, 70)))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("pattern", "chunk", "overlap", "long_text"),
    [
        (
            SPLIT_PATTERN,
            32_768,
            256,
            generate_text(0, 60_000) + "x" * 40_000 + generate_text(1, 9_000),
        ),
        (SPLIT_PATTERN, 16, 12, generate_text(0, 500)),
        (SPLIT_PATTERN, 3, 3, ""),
        (GROUPED_DIGITS_PATTERN, 13, 12, ""),
    ],
    ids=["default", "small", "tiny", "grouped digits"],
)
def test_chunked_encoding_matches_single_pass_and_round_trips(
    spark, pattern, chunk, overlap, long_text
):
    vocabulary = Vocabulary(load_byte_vocabulary().ranks, pattern)
    reference_encoder = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    texts = {
        None: long_text,
        **dict(enumerate([long_text, *EDGE_CASE_TEXTS, *generate_edge_case_texts()])),
    }
    docs_df = documents(
        spark, [*texts.items(), (0, long_text)], clashing=["ids", "digest", "chunk_no"]
    )
    rows = (
        encode_documents(docs_df, vocabulary, chunk, overlap)
        .withColumn("data", decode_token_ids("ids", vocabulary))
        .collect()
    )
    assert len(rows) == len(texts) + 1 and {row.doc_id for row in rows} == set(texts)
    for doc_id, token_ids, decoded_bytes in rows:
        text = texts[doc_id] or ""
        assert (
            token_ids == reference_encoder.encode_ordinary(text)
            and decoded_bytes == text.encode()
        )


def test_pre_tokeniser_matches_tiktoken_on_recent_unicode_letters():
    ranks = load_byte_vocabulary().ranks
    pre_tokeniser = PreTokeniser(SPLIT_PATTERN)
    reference_encoder, piece_encoder = (
        tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"[\s\S]+")
    )
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}'t "
        for code_point in [*range(0x3000), *range(0x10000, 0x40000, 37)]
    )
    pieces = pre_tokeniser.pieces(text)
    assert [
        rank for piece in pieces for rank in piece_encoder.encode_ordinary(piece)
    ] == reference_encoder.encode_ordinary(text)


def test_pickled_pre_tokeniser_works_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['matchlake'] = None; print(pickle.load(sys.stdin.buffer).pieces('é 1'))"
    pickled = cloudpickle.dumps(PreTokeniser(SPLIT_PATTERN))
    stdout = subprocess.check_output(
        [sys.executable, "-X", "utf8", "-c", script], input=pickled, cwd=tmp_path
    )
    assert stdout.decode().strip() == "['é', ' 1']"


def test_decoding_handles_null_and_unknown_ids(spark):
    vocabulary = Vocabulary({b"\xc3": 0, b"\xa9": 1, b"a": 3})
    token_id_lists = [[0, 1], [0], None, [], [3, 2, None, -1, 99, 3]]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "ids array<int>"
    ).select(decode_token_ids("ids", vocabulary))
    assert [row[0] for row in decoded_df.collect()] == [
        "é".encode(),
        b"\xc3",
        b"",
        b"",
        b"aa",
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    vocabulary = load_byte_vocabulary()
    # Synthetic text with a deliberately invalid UTF-8 byte.
    encoded_df = encode_documents(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"), vocabulary
    )
    assert (
        encoded_df.select(decode_token_ids("ids", vocabulary)).first()[0]
        == "a\ufffdb".encode()
    )


def test_empty_table(spark):
    assert (
        encode_documents(documents(spark, []), load_byte_vocabulary()).collect() == []
    )
