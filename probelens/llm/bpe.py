"""Byte-level BPE encoding and decoding with an existing vocabulary.

A text is cut by the vocabulary's split pattern, and each piece is encoded on
its own.  Bytes map to Latin-1 characters so that one Aho-Corasick automaton
finds the longest token at every position in one pass.  The encoder takes the
longest token, keeps it if it may follow the token before it, else tries a
shorter one or steps back.  Two tokens may stand side by side when merging
their joint bytes gives the same two tokens again; that answer is memoised, and
a sequence whose neighbours all fit is exactly what merging by rank produces.
"""

from __future__ import annotations

import base64
import weakref
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import read_table

# Contractions, words, numbers and symbols with an optional leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces and token pairs remembered per task, about 100 MB; longer pieces are encoded each time.
MEMO_ENTRIES = 300_000
MEMO_PIECE_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: base64 token, space, rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Memo(dict):
    """Computes missing values, and starts anew when full."""

    def __init__(self, compute, keep=lambda key: True):
        super().__init__()
        self.compute, self.keep = compute, keep

    def __missing__(self, key):
        value = self.compute(key)
        if self.keep(key):
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


class PairEncoder:
    """Encodes single pieces by token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        # Without a cycle of references, an encoder's memory is free as soon as its task ends.
        encoder = weakref.proxy(self)
        self.fits = Memo(lambda pair: encoder._fits(pair))
        self.shorter = Memo(lambda rank: encoder._shorter(rank))
        self.steps = Memo(lambda rank: encoder._steps(rank))

    def _shorter(self, rank: int) -> int | None:
        token = self.tokens[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def merge(self, data: bytes) -> Iterator[tuple[list[bytes], int]]:
        """Join the neighbours of lowest rank until none is a token.

        Yields the parts before each step, the same list every time, with the
        rank that is joined next, and at last the result with None.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            joined = [self.ranks[pair] for pair in map(bytes.__add__, parts, parts[1:]) if pair in self.ranks]
            yield parts, min(joined, default=None)
            if not joined:
                return
            token = self.tokens[min(joined)]
            i = next(i for i in range(len(parts)) if parts[i] + b"".join(parts[i + 1:i + 2]) == token)
            parts[i:i + 2] = [token]

    def _steps(self, rank: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """First and last part of a token while it is built, each with the rank of the step that ends it.

        None if merging the token's bytes gives something else.
        """
        first, last, never = [], [], len(self.ranks) + 1
        for parts, joined in self.merge(self.tokens[rank]):
            until = never if joined is None else joined
            for steps, part in (first, parts[0]), (last, parts[-1]):
                if steps and steps[-1][0] == part:
                    steps.pop()
                steps.append((part, until))
        return (first, last) if len(parts) == 1 else None

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joint bytes of two tokens gives the same two tokens again.

        It doesn't when, at some step, the last part of the left token and the
        first part of the right one have a lower joint rank than what else
        would become of them.  Of equal ranks, the leftmost is joined first.
        """
        left, right = self.steps[pair[0]], self.steps[pair[1]]
        if not left or not right:
            return False
        left, right, never, i, j = left[1], right[0], len(self.ranks) + 1, 0, 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            joint = self.ranks.get(a + b, never)
            if joint < a_until and joint <= b_until:
                return False
            if a_until == b_until == never:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        end_of_piece = len(piece)
        longest: list[int | None] = [None] * (end_of_piece + 1)
        for end, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = rank  # ends rise, so the last is the longest
        tokens: list[int] = []
        fits, size, shorter = self.fits, self.size, self.shorter
        start, token = 0, longest[0]
        dead = bytearray(end_of_piece + 1)  # positions from which no valid ending was found
        while start < end_of_piece:
            if token is not None:
                end = start + size[token]
                if not dead[end] and (not tokens or fits[tokens[-1], token]):
                    tokens.append(token)
                    start, token = end, longest[end]
                else:
                    token = shorter[token]
            elif tokens:
                dead[start] = 1
                token = tokens.pop()
                start -= size[token]
                token = shorter[token]
            else:
                raise ValueError("the vocabulary lacks single bytes of this text")
        return tuple(tokens)


def encode_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids",
                  pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text as ``into``, an array of int.

    No special tokens are recognised.  A null or empty text gives an empty
    array.  Repeated rows are encoded alike, and an existing column named
    ``into`` is replaced.  The vocabulary, of fixed size, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, pieces_of = PairEncoder(shared.value), regex.compile(pattern).findall
        # The ids of a piece as the bytes of 32-bit numbers: small to keep, and quick to join.
        ids_of = Memo(lambda piece: array("i", encoder.encode(piece.encode())).tobytes(),
                      lambda piece: len(piece) <= MEMO_PIECE_CHARS)
        for batch in texts:
            rows = [b"".join(map(ids_of.__getitem__, pieces_of(t.as_py() or ""))) for t in batch]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>").asNondeterministic()(text))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
                  into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's token ids stand for as ``into``.

    The bytes of any encoded text are that text in UTF-8.  A null array gives
    no bytes; an id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_of = {rank: token for token, rank in shared.value.items()}
        table = pa.array([token_of.get(rank) for rank in range(max(token_of, default=-1) + 1)], pa.large_binary())
        for batch in columns:
            tokens = table.take(batch.flatten())
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            # The tokens lie side by side, so a row is what lies between its first and its last.
            _, starts, data = tokens.buffers()
            ends = np.cumsum([0, *batch.value_lengths().fill_null(0).to_pylist()])
            rows = np.frombuffer(starts, np.int64)[ends] if len(tokens) else 0 * ends
            yield pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(rows), data]).cast(pa.binary())

    return docs.withColumn(into, F.arrow_udf(decode, "binary").asNondeterministic()(ids))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded bytes, of every document.

    ``vocabulary`` is the path of a rank file; by default the multilingual one
    in the folder that TOKENIZER_DIR names.
    """
    import os

    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = encode_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return decode_tokens(docs.drop("text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
