"""Test BPE against the tokenizers library, and token pair compatibility against exact merging."""

import hashlib
import os
import random
from itertools import product

import numpy as np
import pytest
import tokenizers

from daybook.llm.bpe import Tokenizer, decode, encode
from daybook.llm.merges import MergeTable
from daybook.llm.queries import TOKENIZER_FILE, token_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
)

AWKWARD = [
    "It's WE'LL they'd've 12345 3.14 ½ Ⅷ",
    "ΟΔΟΣ İstanbul ẞ e\u0301 \u212b ﬁ",
    "a\x85b\u00a0c\u2028d\x1ce\u200bf\u3000g\ufeffh\u180ei",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|> </w>",
    "a" * 10_001 + " " + "!" * 777 + "  \n\n end ",
]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(8)
    random_texts = [
        "".join(rng.choices("aaeetthnsré雪🙂 .'1", k=size))
        for size in (50, 500, 300_000)
    ]
    rows = [
        *enumerate([*AWKWARD, *random_texts, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (0, AWKWARD[0]),
    ]
    tokenizer = Tokenizer(tokenizer_path(name))
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    expected_ids = [
        (i, reference.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]

    encoded_df = encode(documents(spark, rows), tokenizer)
    assert encoded_df.collect() == [
        (doc_id, len(ids), ids) for doc_id, ids in expected_ids
    ]
    expected_texts = [
        (i, reference.decode(ids, skip_special_tokens=False)) for i, ids in expected_ids
    ]
    assert decode(encoded_df, tokenizer).collect() == expected_texts


def test_pair_compatibility_matches_exact_merging():
    rng = random.Random(8)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices([t for t, s in enumerate(vocab) if len(s) < 4], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    merge_table = MergeTable(merges, len(vocab))
    reachable_tokens = [
        t for t, symbols in enumerate(vocab) if merge_table.merge(list(symbols)) == [t]
    ]
    pairs = list(product(reachable_tokens, repeat=2))
    expected = [merge_table.merge([*vocab[a], *vocab[b]]) == [a, b] for a, b in pairs]
    assert merge_table.compatible(*np.array(pairs).T).tolist() == expected


def test_handles_empty_input_nulls_and_invalid_token_ids(spark):
    tokenizer = Tokenizer(tokenizer_path(TOKENIZER_FILE))
    assert encode(documents(spark, []), tokenizer).collect() == []
    assert encode(documents(spark, [(1, None)]), tokenizer, ["decoded"]).collect() == [
        (1, "")
    ]
    invalid_rows = [(1, None), (2, [None, -1, 10**9, 0])]
    df = spark.createDataFrame(invalid_rows, "doc_id long, token_ids array<int>")
    assert decode(df, tokenizer).collect() == [(1, ""), (2, "!")]


def test_token_digests_match_tokenizers_library(spark, small_cohort):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    actual = collect_by_id(token_digests(spark, small_cohort))
    for row in read_sample_rows(small_cohort, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        payloads = np.array(ids, "<u4").tobytes(), decoded.encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert actual[row["doc_id"]][1:] == (len(ids), *digests)
