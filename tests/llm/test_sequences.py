"""Training sequences, whitening and the trie of conversations, against plain Python.

All texts, vectors and chat turns here are made up for the tests.
"""

import hashlib
import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillet.llm.packing import binary_lengths, cut_documents, document_sequences, write_buckets
from rillet.llm.prefix_trie import NO_ENDS, prefix_trie, turn_sequences
from rillet.llm.whitening import embedding_whitening, whiten

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " \t\n", "one", "It's THE end, isn't it?  No...", "été, ≠ ≠  x", "Word,word.Word;(word)!?,,..",
         "İstanbul ΣΑΣ K", "<|endoftext|>a, b", "tail " * 5000, "中文， 123,456.7", "a\x00b\x0bc\x85d"]


@pytest.mark.parametrize("tokenizer", [WORDS, BYTES])
def test_sequences_hold_every_token_once(spark, scratch, tokenizer):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(3, "one", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, ids string")
    stored = write_buckets(cut_documents(docs, tokenizer, longest=64), scratch + "/buckets").collect()
    model = Tokenizer.from_file(tokenizer)
    joined = defaultdict(list)
    for r in sorted(stored, key=lambda r: (r["doc_id"], r["start"], r["sequence_id"])):
        assert r["length"] == len(r["ids"]) <= 64 and r["length"] & (r["length"] - 1) == 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        joined[r["doc_id"]].append(r)
    assert len({r["sequence_id"] for r in stored}) == len(stored)
    assert [len(r["ids"]) for r in joined.pop(3)] == [2, 2]
    for i, found in joined.items():
        ids = model.encode(TEXTS[i] or "", add_special_tokens=False).ids + [2]
        assert [x for r in found for x in r["ids"]] == ids
        assert {r["doc_tokens"] for r in found} == {len(ids)}
        assert [r["start"] for r in found] == [sum(len(q["ids"]) for q in found[:k]) for k in range(len(found))]


def test_binary_lengths():
    assert binary_lengths(1) == [1] and binary_lengths(4096) == [4096]
    assert binary_lengths(2 * 4096 + 13) == [4096, 4096, 8, 4, 1]


def test_no_documents_give_no_sequences(spark):
    assert cut_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0
    with pytest.raises(ValueError):
        cut_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS, longest=100)


def test_stored_documents_as_sequences(spark, data_dir):
    found = document_sequences(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found.select("doc_id").distinct().count() == docs.count()
    assert found.where("offset <> 0 or length > 4096").count() == 0


def expected_whitening(vectors):
    """Whole numbers of every usable vector, their deviations and the leading components."""
    x = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in x.items()}
    return x, fit, n, sums, deviation


def test_whitening_matches_plain_covariance(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet")
    vectors = {r["vec_id"]: r["embedding"] for r in table.collect()}
    x, fit, n, sums, deviation = expected_whitening(vectors)
    values, axes = np.linalg.eigh(np.cov(np.array(fit).T, bias=True))
    found = embedding_whitening(spark, f"{data_dir}/odd").collect()
    assert len(found) == 4 * len(x) and {r["vec_id"] for r in found} == set(x)
    for r in found:
        k = -r["component"]
        assert r["n"] == n and r["deviation"] == deviation[r["vec_id"]]
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        expected = (np.array(x[r["vec_id"]]) - np.array(sums) / n) @ axes[:, k] / math.sqrt(values[k])
        assert abs(r["whitened"]) == pytest.approx(abs(expected), abs=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Copies, a short vector, entries near 2^40 and vectors that cannot be used.
    vectors = {1: [0.5, -0.001, 3.0], 2: [0.5, -0.001, 3.0], 3: [1.0], 4: [2.0**32, 5.0, -7.25], 5: [0.0, 1.0, -(2.0**31)],
               6: None, 7: [nan, 0.0, 0.0], 8: [None, 0.0, 0.0], 9: [0.0, inf, 0.0]}
    df = spark.createDataFrame([(i, v, 3, 4) for i, v in vectors.items()], "vec_id long, embedding array<double>, n int, x int")
    _, _, n, _, deviation = expected_whitening(vectors | {3: [1.0, 0.0, 0.0]})
    found = whiten(df).collect()
    assert {(r["vec_id"], int(r["deviation"])) for r in found} == set(deviation.items())
    assert {r["n"] for r in found} == {n} == {4} and {r["component"] for r in found} == {1, 2, 3}


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [])], schema)).count() == 0
    one = whiten(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], schema)).collect()
    assert {(r["vec_id"], r["component"], r["deviation"], r["whitened"], r["identity_error"]) for r in one} == {
        (i, k, 0, None, None) for i in (1, 2) for k in (1, 2)}


def expected_trie(conversations):
    """All nodes of the trie by brute force; ``conversations`` maps ids to tuples of (role, text)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children.get(n, 0), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


def test_trie_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    conversations = {}
    for c in range(300):
        # A third are equal, most begin alike, and a few go on for many turns.
        size = 4 if c % 3 == 0 else int(rng.integers(1, 6)) if c % 50 else 90
        kinds = np.zeros(size, int) if c % 3 == 0 else rng.integers(0, 2, size)
        conversations[c] = tuple(("user" if k % 2 == 0 else "assistant", f"turn {'é' * k}{v}") for k, v in enumerate(kinds))
    rows = [(c, k, role, text, 1, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, path string")
    found = prefix_trie(turn_sequences(table.repartition(5)))
    assert {tuple(r) for r in found.collect()} == expected_trie(conversations)


def test_trie_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(turn_sequences(spark.createDataFrame([], schema))).count() == 0
    rows = [(1, None, None, "first"), (1, 2, "user", None), (2, 5, "", "first"), (2, 6, "user", ""), (3, 1, "user", ""),
            (3, 1, "user", ""), (None, 1, "user", "lost")]
    expected = {1: (("", "first"), ("user", "")), 2: (("", "first"), ("user", "")), 3: (("user", ""), ("user", ""))}
    assert {tuple(r) for r in prefix_trie(turn_sequences(spark.createDataFrame(rows, schema))).collect()} == expected_trie(expected)
    silent = spark.createDataFrame([(4, None), (7, [])], "conv_id long, turns array<struct<key: binary, n_chars: long>>")
    assert [tuple(r) for r in prefix_trie(silent).collect()] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,7").hexdigest())]
    assert NO_ENDS == hashlib.sha256().hexdigest()
