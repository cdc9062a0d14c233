"""Synthetic documents and plain-Python reference implementations for the corpus tests."""

import random
import re

import numpy as np
import xxhash

# Synthetic edge cases: null, blank and very short texts, plus inputs that stress case folding and tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÄRGER İstanbul ΟΔΟΣ ǅ ß e\u0301 \u0301 no\u00a0break\u2003wide\u0085next \x00 nul \x1c\x1f",
    "🏏👩\u200d👩\u200d👧 板球比赛 ١٢٣ it's they're I'LL '' 're",
    "<|endoftext|> marker<|startoftext|>inside",
    "ends in space \n\n  ",
]


def generate_text(seed, num_words):
    """Generate synthetic text with a long-tailed word distribution."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ji ke lo mu na pe ri so tu va".split()
    word_ids = (int(4096 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
        for word_id in word_ids
    )


def documents(spark, rows, schema="doc_id bigint, text string", clashing=()):
    """Create a DataFrame from `rows`, adding a string column for each name in `clashing` to test name collisions."""
    return spark.createDataFrame(list(rows), schema).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in clashing)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text, shingle_size, weight_fn=lambda shingle: 1):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    ).view(np.int64)
    bit_sums = np.array([weight_fn(shingle) for shingle in shingles]) @ (
        (hashes[:, None] >> np.arange(64) & 1) * 2 - 1
    )
    return int(np.packbits(bit_sums > 0, bitorder="little").view("<i8")[0])


def generate_fingerprints(seed):
    """Generate random fingerprints, a dense cluster, a long random-walk chain and boundary values."""
    rng = random.Random(seed)
    values = {0, 1, 2**63, 2**63 + 6, 2**64 - 1, 2**63 - 1} | {
        rng.getrandbits(64) for _ in range(100)
    }
    cluster_centre = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    values |= {
        cluster_centre
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(150)
    }
    for _ in range(30):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 3, 3, 4]))
        )
        values.add(chain_value)
    return sorted(value - (value >> 63 << 64) for value in values)


def reference_neighbours(fingerprints, radius):
    distinct = sorted(set(fingerprints))
    return {
        a: [b for b in distinct if 0 < ((a ^ b) % 2**64).bit_count() <= radius]
        for a in distinct
    }


def reference_components(neighbours):
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
