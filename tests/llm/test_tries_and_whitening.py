"""Conversation trie, BPE with word ends and whitening against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from probelens.llm import conversation_trie, whitening, word_bpe

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(chats: list[tuple[int, list[tuple[str, str]]]]) -> set[tuple]:
    """The nodes of the trie, by listing every prefix of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in chats:
        for n in range(len(turns) + 1):
            members.setdefault(tuple(turns[:n]), []).append(conv_id)

    def under(node):
        return [n for n in members if n[:len(node)] == node]

    def children(node):
        return [n for n in under(node) if len(n) == len(node) + 1]

    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
             sum(not children(n) for n in under(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under(node) if n),
             hashlib.sha256(",".join(str(c) for c in sorted(i for i, t in chats if tuple(t) == node)).encode()).hexdigest())
            for node, ids in members.items()}


NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_trie_equals_a_list_of_all_prefixes(spark):
    draw = random.Random(3)
    said = [("user", "é"), ("assistant", "yes"), ("user", ""), ("", "yes"), ("us", "er")]
    chats = [(i, [draw.choice(said) for _ in range(draw.randrange(6))]) for i in range(300)]
    chats += [(i, chats[7][1]) for i in range(1000, 1400)] + [(5000, [said[0]] * 30), (-3, [])]
    table = spark.createDataFrame(chats, TURNS).withColumn("depth", F.lit("clash")).repartition(5)
    assert {tuple(r) for r in conversation_trie.conversation_trie(table).select(NODE).collect()} == plain_trie(chats)


def test_trie_of_odd_conversations(spark):
    rows = [(1, [("user", None), None]), (1, [("user", None), None]), (2, None), (None, [("user", "x")])]
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).select(NODE)
    assert {tuple(r) for r in found.collect()} == plain_trie([(1, [("user", ""), ("", "")])] * 2 + [(2, [])])
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (1, 2, "a", "z"), (1, 2, "a", "z")]
    [row] = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(t) for t in row.turns] == [("", "first"), ("a", ""), ("a", "z"), ("a", "z"), ("b", "x")]


@pytest.fixture(scope="module")
def words():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE)
    return word_bpe.read_vocabulary(path), Tokenizer.from_file(path)


def test_word_tokens_equal_the_reference_encoder(spark, words):
    vocabulary, known = words
    draw = random.Random(4)
    letters = ["".join(draw.choice("aeinrst") for _ in range(draw.randrange(1, 30))) for _ in range(3000)]
    texts = [None, "", " \n", "It's ΑΣ É é 123 世界 🙂🙂!?<|endoftext|>x<|startoftext|>", "ab" * 20_000, "!" * 999, " ".join(letters), " ".join(letters)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("decoded", F.lit("clash"))
    rows = word_bpe.decode_words(word_bpe.encode_words(table, vocabulary), vocabulary).orderBy("doc_id").collect()
    ids = [known.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.token_ids for r in rows] == ids
    assert [r.decoded for r in rows] == [known.decode(i, skip_special_tokens=False) for i in ids]
    assert word_bpe.encode_words(table.limit(0), vocabulary).count() == 0


def test_large_batches_are_encoded_and_decoded_in_parts(spark, words, monkeypatch):
    made, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(word_bpe.F, "arrow_udf", lambda function, kind: made.append(function) or arrow_udf(function, kind))
    table = spark.createDataFrame([("x",)], "text string")
    word_bpe.decode_words(word_bpe.encode_words(table, words[0]), words[0])
    encode, decode = made
    texts = [None, *["word " * 20_000] * 200, ""]
    ids = list(encode(iter([pa.array(texts), pa.array([], pa.string())])))
    assert max(len(part.flatten()) for part in ids) < 1_000_000
    whole = pa.concat_arrays(ids)
    decoded = list(decode(iter([whole])))
    assert max(pc.sum(pc.binary_length(part)).as_py() or 0 for part in decoded) < 10_000_000
    assert pa.concat_arrays(decoded).to_pylist() == [" ".join(["word</w>"] * len((t or "").split())) for t in texts]


def test_unknown_ids_are_an_error(spark, words):
    table = spark.createDataFrame([([1, 10**6],)], "token_ids array<int>")
    with pytest.raises(Exception, match="vocabulary|out of bounds"):
        word_bpe.decode_words(table, words[0]).collect()


@pytest.mark.parametrize("values", [
    np.linspace(1, 10, 40), 10.0 ** -np.arange(15), np.ones(6), np.r_[np.zeros(5), 1, 2],
    np.r_[1 + 1e-9 * np.arange(8), np.linspace(2, 3, 20)], np.r_[1e6, 1e6 * (1 + 1e-10), np.linspace(1e-3, 3, 20)]])
def test_eigenvectors_to_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 5e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * values.max()


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(5)
    data = np.rint(draw.normal(size=(500, 6)) @ draw.normal(size=(6, 6)) * 100 + 5000)
    data[:, 3] = 7  # a dimension without variance
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [1.0]), (904, [])]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)] + odd, "id long, vector array<double>").repartition(3)
    model = whitening.fit_whitening(table)
    rows = whitening.whiten(table, model).withColumn("deviation", whitening.squared_deviation("vector", model)).orderBy("id").collect()
    found = np.array([r.whitened for r in rows])
    assert found.shape == (500, 5) and np.abs(found.mean(axis=0)).max() < 1e-12
    assert np.abs(found.T @ found / 500 - np.eye(5)).max() < 1e-12
    assert abs(model.explained.sum() - 1) < 1e-12 and whitening.identity_error(whitening.whiten(table, model)) < 1e-12
    assert int(rows[0].deviation) == sum(int(500 * x - t) ** 2 for x, t in zip(data[0], data.sum(axis=0)))
    assert whitening.fit_whitening(table.limit(0)) is None
    assert whitening.fit_whitening(table.where("id in (1, 900)")).values.size == 0
