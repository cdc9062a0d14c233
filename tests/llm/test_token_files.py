"""Tests that token files store the tokenizer output in order and can be memory-mapped by any reader."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm.inputs import resolve_tokenizer_path
from matchlake.llm.token_files import read_token_files, write_token_files
from matchlake.llm.word_encoder import TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"), [(WORDS, 2, 2), (BYTES, 70_000, 4)]
)
def test_round_trip(spark, tmp_path, name, end_id, id_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [(None, "no id"), *((7 * i - 20, text) for i, text in enumerate(texts))]
    rows += [(2**62, "tie a"), (2**62, "tie b"), (2**62, "tie b")]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]

    docs_df = documents(spark, reversed(rows), clashing=["shard_no", "start"])
    output_dir = tmp_path / "with space"
    tokenizer = TokenizerFile.read(
        resolve_tokenizer_path(name), drops_white_space=name == WORDS
    )
    shards = (
        write_token_files(docs_df, tokenizer, str(output_dir), end_id)
        .orderBy("shard_no")
        .collect()
    )
    assert len(shards) > 1 and {shard.id_bytes for shard in shards} == {id_bytes}
    all_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.name}.bin", f"<u{id_bytes}", "r")
            for shard in shards
        ]
    )
    offsets = np.concatenate(
        [
            shard.base + np.memmap(output_dir / f"{shard.name}.idx", "<u8", "r")[:-1]
            for shard in shards
        ]
    )
    assert [ids.tolist() for ids in np.split(all_ids, offsets[1:])] == expected

    # Orphan files from failed tasks are ignored because they are not in the manifest.
    (output_dir / "000000-lost.bin").write_bytes(b"half")
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == offsets.tolist()
    assert [
        np.frombuffer(row.tokens, "<u4", row.n_tokens).tolist() for row in actual
    ] == expected

    (output_dir / f"{shards[0].name}.bin").write_bytes(b"cut")
    with pytest.raises(Exception, match="sizes that the manifest states"):
        read_token_files(spark, str(output_dir)).collect()


def test_per_word_encoding_matches_full_text_encoding():
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORDS))
    encode = TokenizerFile.read(
        resolve_tokenizer_path(WORDS), drops_white_space=True
    ).encoder()
    fragments = st.sampled_from(
        [*"aSs'.,^<=|>1 \n\u0301\u0338\xa0ΣİéK", "<|endoftext|>", "'ll"]
    ) | st.text(max_size=2)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        ids, offsets = encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_writes_empty_table_and_refuses_to_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        TokenizerFile.read(resolve_tokenizer_path(WORDS)),
        str(tmp_path),
        2,
    )
    assert write_token_files(*write_args).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="does not drop white space"):
        TokenizerFile.read(resolve_tokenizer_path(BYTES), drops_white_space=True)
