"""Benchmark decontamination: find test questions and answers inside documents.

Benchmark items and documents are normalised to words (ASCII letters in lower
case, digits and everything beyond ASCII; all else separates).  Every run of
``window`` consecutive words of an item is a pattern of one Aho-Corasick
automaton.  Each benchmark word is a pair of symbols, so a document is scanned
once, two steps per word, whatever the number of patterns.  Hits are word
positions, and map back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import code_points, read_table, stored

WINDOW = 13
# A document is contaminated when at least one word in so many is hit.
HIT_SHARE = 20
# Item words that one automaton takes: about 100 MB of automaton for windows of 13.
BLOCK_WORDS = 75_000

# Bytes of words stay, in lower case; every other byte becomes a space.
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else
                b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
# The two symbols of a word come from ranges of their own, so matches start and
# end at words, and no state of the automaton has more branches than this.
_BRANCHES = 512
_UNKNOWN = "\0\0"

CONTAMINATION = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
                 "spans: array<struct<start: bigint, end: bigint>>, runs: array<struct<first: bigint, last: bigint>>>")
_PAIR = {"spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
         "runs": pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class WindowMatcher:
    """The automaton over all windows of a block of items."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            coded = [self.symbols.setdefault(w, self._symbol(len(self.symbols))) for w in words_of(text)]
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault("".join(coded[i:i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, names in owners.items():
            self.automaton.add_word(pattern, (len(pattern), names))
        self.automaton.make_automaton()
        # Stretches of benchmark words long enough for the shortest pattern.
        self.stretches = re.compile("[^\0]{%d,}" % min(map(len, owners), default=1)).finditer if owners else None

    @staticmethod
    def _symbol(number: int) -> str:
        high, low = divmod(number, _BRANCHES)
        return chr(1 + low) + chr(0x10000 + high)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """First and last word of every window found, and the items they belong to."""
        runs, items = [], set()
        if self.stretches:
            for stretch in self.stretches("".join(map(self.symbols.get, words, repeat(_UNKNOWN)))):
                for end, (length, names) in self.automaton.iter(stretch[0]):
                    last = (stretch.start() + end) // 2
                    runs.append((last - length // 2 + 1, last))
                    items |= names
        return runs, items


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of closed intervals, touching ones joined, in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def _char_spans(text: bytes, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    at = code_points(text)
    bounds = [m.span() for m in _WORD.finditer(text)]
    return [{"start": int(at[bounds[a][0]]), "end": int(at[bounds[b][1]])} for a, b in runs]


def _scanner(shared, window: int):
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = WindowMatcher(shared.value, window)
        for texts, before in columns:
            rows = {"n_words": [], "n_hit": [], "items": [], "spans": [], "runs": []}
            for value, earlier in zip(texts, before):
                text, earlier = value.as_py() or b"", earlier.as_py()
                words = words_of(text)
                runs, items = matcher.hits(words)
                if earlier:
                    runs += [(r["first"], r["last"]) for r in earlier["runs"]]
                    items |= set(earlier["items"])
                runs = merge_runs(runs)
                rows["n_words"].append(len(words))
                rows["n_hit"].append(sum(b - a + 1 for a, b in runs))
                rows["items"].append(sorted(items))
                rows["spans"].append(_char_spans(text, runs) if runs else [])
                rows["runs"].append([{"first": a, "last": b} for a, b in runs])
            types = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), **_PAIR}
            yield pa.StructArray.from_arrays([pa.array(rows[k], t) for k, t in types.items()], list(types))
    return F.arrow_udf(scan, CONTAMINATION).asNondeterministic()  # so that a filter never runs it twice


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        text = bytes(text)
        n = len(words_of(text))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, into: str = "contamination",
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a struct column ``into`` that says what of the benchmark each row holds.

    n_words, n_hit (words inside any occurrence of a window), items (ids as
    text, sorted), spans (hit passages as code point offsets, end exclusive)
    and runs (the same as first and last word).  An item shorter than the
    window is one pattern; an item without words is none.

    A null or empty text has no words and no hits.  Items with null text or id
    are left out.  Repeated rows each get their own result, and an empty
    benchmark hits nothing.  An existing column named ``into`` is replaced.

    A benchmark of more than ``block_words`` words is taken in blocks, each
    with its own automaton and pass, because every task holds one automaton.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             F.col(item_text).cast("binary").alias("words")).dropna()
    before = F.lit(None).cast(CONTAMINATION)
    found = None
    for block in _blocks(items, block_words):
        if found is not None:  # one automaton in a task at a time
            found, before = stored(found, "contamination"), F.col(into)
        found = (docs if found is None else found).withColumn(
            into, _scanner(spark.sparkContext.broadcast(block), window)(F.col(text).cast("binary"), before))
    return found


def is_contaminated(into: str = "contamination", share: int = HIT_SHARE) -> F.Column:
    """Whether at least one word in ``share`` is hit, and one at all."""
    hit = F.col(into)
    return (hit["n_hit"] > 0) & (share * hit["n_hit"] >= hit["n_words"])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it is contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.col("contamination")
    return found.select("doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
                        F.size(hit["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
