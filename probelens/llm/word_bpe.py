"""BPE with word ends: encoding and decoding with an existing tokenizer file.

A text is cut at white space, and only distinct chunks are put in lower case, cut
into words and encoded.  The words of a block of texts form a trie.  BPE has a property
that lets all words below a node share its work: the encoding of a prefix is
that of a shorter prefix plus one last token.  So a node needs no more than its
last token, which is the one that may follow the last token of the node where it
begins.  Going down the trie depth-first passes these states on, and a word's
encoding is read back from its last node.

Taken in sorted order, the words list the trie's branches depth-first: each word
adds the nodes beyond the prefix that it shares with the word before it.  So only
the branch in hand is kept.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Bytes of text whose words enter one trie, words that a task remembers, and longest word remembered.
BLOCK_BYTES = 4_000_000
MEMO_WORDS = 200_000
MEMO_WORD_CHARS = 64
# Tokens decoded at once.
BLOCK_TOKENS = 500_000
# Control characters that str.split takes for white space, though Unicode doesn't, and a pattern that knows the difference.
NOT_WHITE = "\x1c\x1d\x1e\x1f"
WHITE = regex.compile(r"\s+")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, have the letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def last_marked(word: str) -> str:
    """A word's last symbol is another one than the same byte within a word."""
    return word[:-1] + chr(ord(word[-1]) + 256)


def word_symbols(word: str) -> str:
    return last_marked(word.encode().decode("latin-1"))


@dataclass
class Vocabulary:
    """Tokens as strings of symbols: Latin-1 characters for bytes, 256 higher at the end of a word."""

    pattern: str
    ids: dict[str, int]
    texts: dict[int, str]
    merges: list[tuple[str, str]]
    special: dict[str, int] = field(default_factory=dict)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file of this kind: lower case, byte-level, with word ends.

    Raises ValueError for one whose merges come before those of their parts, or
    whose special tokens take more than their own text.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    byte_of = byte_letters()

    def symbols(token: str) -> str:
        plain = "".join(chr(byte_of[c]) for c in token.removesuffix(WORD_END))
        return last_marked(plain) if token.endswith(WORD_END) else plain

    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    if any(t[name] for t in content["added_tokens"] for name in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError("special tokens that take in their surroundings are not supported")
    model = content["model"]
    merges = [tuple(map(symbols, pair.split(" ") if isinstance(pair, str) else pair)) for pair in model["merges"]]
    ids = {symbols(t): i for t, i in model["vocab"].items() if t not in special}
    known = {t for t in ids if len(t) == 1}
    for left, right in merges:
        if not {left, right} <= known or left + right in known:
            raise ValueError("the merges are not in the order in which they build tokens")
        known.add(left + right)
    [pattern] = [p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
    return Vocabulary(pattern, ids, {i: t for t, i in [*model["vocab"].items(), *special.items()]}, merges, special)


class TrieEncoder:
    """Encodes sets of words, the work for shared prefixes done once."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = vocabulary.ids
        self.never = len(vocabulary.merges)
        self.rank = {left + right: rank for rank, (left, right) in enumerate(vocabulary.merges)}
        self.parts = {left + right: (left, right) for left, right in vocabulary.merges}
        # Lengths of the tokens with the same ending of up to three symbols, longest first.
        lengths: dict[str, set[int]] = {}
        for token in self.rank:
            lengths.setdefault(token[-3:], {1}).add(len(token))
        for end, n in lengths.items():
            n.update(lengths.get(end[1:], ()))
        self.lengths = {end: sorted(n, reverse=True) for end, n in lengths.items()}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.follows: dict[int, bool] = {}
        self.whole: dict[str, bool] = {}
        self.edges: tuple[dict, dict] = {}, {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What lies at one side of a token while it is built, each with the merge that ends it."""
        if (found := self.edges[side].get(token)) is None:
            found, part, until = [], token, self.never
            while part in self.parts:
                found.append((part, until))
                until, part = self.rank[part], self.parts[part][side]
            found = self.edges[side][token] = [*reversed([*found, (part, until)])]
        return found

    def _joined(self, left: str, right: str) -> int:
        """The first merge across the border of two tokens side by side, or ``never``.

        Merges go by rank.  Of equal ones the leftmost is first, so a part is
        taken by its left neighbour before it can take its right one.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            if self.parts.get(joint := a + b) == (a, b) and (rank := self.rank[joint]) < a_until and rank <= b_until:
                return rank
            if a_until == b_until == self.never:
                return self.never
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _whole(self, token: str) -> bool:
        """Whether merging the symbols of a token gives that token."""
        if token not in self.whole:
            left, right = self.parts.get(token, ("", ""))
            self.whole[token] = not left or (self._whole(left) and self._whole(right)
                                             and self._joined(left, right) == self.rank[token])
        return self.whole[token]

    def _follows(self, pair: int) -> bool:
        """Whether the token in the low half may come after the one in the high half, or first if that is -1."""
        if len(self.follows) >= MEMO_WORDS:
            self.follows.clear()
        last, token = pair >> 32, self.tokens[pair & 0xFFFFFFFF]
        found = self._whole(token) and (last < 0 or self._joined(self.tokens[last], token) == self.never)
        self.follows[pair] = found
        return found

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word, given as its symbols, with its token ids as the bytes of 32-bit numbers."""
        ids, lengths, follows = self.ids.get, self.lengths.get, self.follows.get
        branch = ""
        last = [-1]  # the last token of every prefix of the branch, and where it begins
        begin = [0]
        for symbols in sorted(words):
            shared, most = 0, min(len(branch), len(symbols))
            while shared < most and branch[shared] == symbols[shared]:
                shared += 1
            del last[shared + 1:], begin[shared + 1:]
            for end in range(shared + 1, len(symbols) + 1):
                for n in lengths(symbols[end - 3:end] if end > 2 else symbols[:end]) or lengths(symbols[end - 2:end], (1,)):
                    start = end - n
                    if start >= 0 and (token := ids(symbols[start:end])) is not None:
                        pair = last[start] << 32 | token
                        if (may := follows(pair)) or (may is None and self._follows(pair)):
                            last.append(token)
                            begin.append(start)
                            break
                else:
                    raise ValueError("the vocabulary lacks single bytes of this text")
            branch, end, found = symbols, len(symbols), []
            while end:
                found.append(last[end])
                end = begin[end]
            found.reverse()
            yield symbols, array("i", found).tobytes()


class TextEncoder:
    """Encodes whole texts, and remembers the chunks between white space that come up again."""

    def __init__(self, vocabulary: Vocabulary):
        self.words, self.words_in = TrieEncoder(vocabulary), regex.compile(vocabulary.pattern).findall
        self.special = {text: array("i", [i]).tobytes() for text, i in vocabulary.special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # forgotten when the newer ones are full

    def split(self, text: str) -> list[list[str]]:
        """What white space separates, between special tokens; every other item is such a token."""
        parts = self.cut(text) if any(s in text for s in self.special) else [text]
        return [[part] if i % 2 else part.split() if not any(c in part for c in NOT_WHITE) else WHITE.split(part)
                for i, part in enumerate(parts)]

    def learn(self, chunks: set[str]) -> None:
        if len(self.known) + len(chunks) > MEMO_WORDS:
            self.known, self.older = {}, self.known
        missing = chunks.difference(self.known)
        self.known.update((c, self.older[c]) for c in missing & self.older.keys())
        words = {c: [*map(word_symbols, self.words_in(unicodedata.normalize("NFC", c).replace("Σ", "σ").lower()))]
                 for c in missing.difference(self.older)}
        encoded = dict(self.words.encode(set().union(*words.values())))
        self.known.update((c, b"".join(map(encoded.__getitem__, found))) for c, found in words.items())

    def ids(self, text: str) -> bytes:
        return b"".join(self.special[part[0]] if i % 2 else b"".join(map(self.known.__getitem__, part))
                        for i, part in enumerate(self.split(text)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit numbers."""
        chunks: set[str] = set()
        for text in texts:
            chunks.update(*self.split(text)[::2])
        self.learn(chunks)
        rows = list(map(self.ids, texts))
        for chunk in chunks:
            if len(chunk) > MEMO_WORD_CHARS:
                del self.known[chunk]
        return rows


def blocks(batch: pa.Array, sizes: pa.Array, most: int) -> Iterator[pa.Array]:
    """The rows of a batch in order, cut where their sizes add up to about ``most``, so that results are small at any one time."""
    filled = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def encode_words(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as ``into``, an array of int.

    The strings of special tokens become those tokens, and white space is
    dropped.  A null or empty text gives an empty array.  An existing column
    ``into`` is replaced.  The vocabulary, of fixed size, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A Python worker keeps broadcast values, so its next task goes on with the same encoder.
        if "encoder" not in shared.value:
            shared.value["encoder"] = TextEncoder(Vocabulary(**shared.value["vocabulary"]))
        encoder = shared.value["encoder"]
        for batch in texts:
            for block in blocks(batch, pc.binary_length(batch), BLOCK_BYTES):
                rows = encoder.encode([t.as_py() or "" for t in block])
                offsets = np.cumsum([0, *map(len, rows)]) // 4
                yield pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>").asNondeterministic()(text))


def decode_words(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the tokens of each row's ids, as the vocabulary writes them, joined by spaces.

    Word ends stay visible, so the words of the text can be told apart.  A null
    array gives an empty string; an id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.texts)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array([shared.value.get(i) for i in range(max(shared.value, default=-1) + 1)], pa.large_string())
        for batch in columns:
            for block in blocks(batch, batch.value_lengths(), BLOCK_TOKENS):
                tokens = table.take(block.flatten())
                if tokens.null_count:
                    raise ValueError("an id is not in the vocabulary")
                offsets = np.cumsum([0, *block.value_lengths().fill_null(0).to_pylist()])
                rows = pa.LargeListArray.from_arrays(offsets, tokens)
                yield pc.binary_join(rows, pa.scalar(" ", pa.large_string())).cast(pa.string())

    return docs.withColumn(into, F.arrow_udf(decode, "string").asNondeterministic()(ids))


def word_token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, of every document.

    ``vocabulary`` is the path of a tokenizer file; by default the one with word
    ends in the folder that TOKENIZER_DIR names.
    """
    import os

    known = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = encode_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"), known)
    return decode_words(docs.drop("text"), known).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
