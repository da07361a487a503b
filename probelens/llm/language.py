"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first letter's vector rotated twice, times the
second's rotated once, times the third's.  A text's vector is the sum of its
letter triples, a language's prototype is the sum of its texts' vectors, and a
text belongs to the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import fold, read_table

DIMENSIONS = 1024
UNDETERMINED = "und"
# Each text adds a vector of this length to its prototype, in whole numbers, so
# that sums don't depend on their order.
TEXT_LENGTH = 1_000_000
# Letter triples remembered per task: 64 MB.
MEMO_TRIPLES = 65_536
_LETTER_BITS = 21  # a code point fits

PREDICTION = "struct<lang: string, score: double>"


class TextEncoder:
    """Turns texts into hyperdimensional vectors."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.kinds = np.zeros(0x110000, np.int8)  # 0: not seen yet, 1: letter, 2: other
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.triples = np.empty((1024, dimensions), np.int8)

    def letter(self, code: int) -> np.ndarray:
        """The letter's vector; the same in every task, as its code point is the seed."""
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), self.dimensions)
        return self.letters[code]

    def triple(self, key: int) -> int:
        """Row of the bound vector of three letters."""
        row = self.rows.get(key)
        if row is None:
            row = self.rows[key] = len(self.rows)
            if row == len(self.triples):
                self.triples = np.concatenate([self.triples, np.empty_like(self.triples)])
            mask = (1 << _LETTER_BITS) - 1
            self.triples[row] = (np.roll(self.letter(key >> 2 * _LETTER_BITS), 2)
                                 * np.roll(self.letter(key >> _LETTER_BITS & mask), 1) * self.letter(key & mask))
        return row

    def encode(self, text: str) -> np.ndarray | None:
        """The text's vector, or None if it has no letter.

        Case is ignored.  Everything between words counts as one space.
        """
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        for code in np.unique(codes[self.kinds[codes] == 0]).tolist():
            self.kinds[code] = 1 if chr(code).isalpha() else 2
        codes = np.where(self.kinds[codes] == 1, codes, 32).astype(np.int64)
        if not (codes != 32).any():
            return None
        codes = np.concatenate(([32], codes, [32]))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        keys, counts = np.unique(codes[:-2] << 2 * _LETTER_BITS | codes[1:-1] << _LETTER_BITS | codes[2:],
                                 return_counts=True)
        if len(self.rows) + len(keys) > MEMO_TRIPLES:
            self.rows.clear()
        total = np.zeros(self.dimensions, np.float32)
        for at in range(0, len(keys), MEMO_TRIPLES // 8):  # texts in scripts with many letters
            part = slice(at, at + MEMO_TRIPLES // 8)
            rows = [self.triple(key) for key in keys[part].tolist()]
            total += counts[part].astype(np.float32) @ self.triples[rows].astype(np.float32)
        return total


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang",
                     dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The prototype vector of every language in ``docs``.

    Each text weighs the same, however long.  Rows with null language, null
    text or no letter teach nothing.  Tasks add up their own texts first; what
    reaches the driver is one vector for each language.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = TextEncoder(dimensions), {}
        for batch in batches:
            for name, value in zip(batch.column("lang").to_pylist(), batch.column("text")):
                vector = encoder.encode(value.as_py())
                if vector is not None and (length := np.linalg.norm(vector)):
                    sums.setdefault(name, np.zeros(dimensions, np.int64))
                    sums[name] += np.rint(vector * (TEXT_LENGTH / length)).astype(np.int64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * dimensions, "at": np.arange(dimensions, dtype=np.int32),
                                              "value": total})

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = known.mapInArrow(add_up, "lang string, at int, value long").groupBy("lang", "at").agg(F.sum("value"))
    found: dict[str, np.ndarray] = {}
    for name, at, value in sums.collect():
        found.setdefault(name, np.zeros(dimensions, np.float32))[at] = value / TEXT_LENGTH
    return found


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                      into: str = "language") -> DataFrame:
    """``docs`` with the struct column ``into``: the nearest language and its cosine, 0 to 1.

    The language is ``und`` with score 0 for null texts, texts without a
    letter, and all texts if there is no prototype.  Ties go to the language
    that comes first in the alphabet.  An existing column ``into`` is replaced.
    """
    names = sorted(prototypes)
    dimensions = len(prototypes[names[0]]) if names else DIMENSIONS
    table = np.stack([prototypes[n] / (np.linalg.norm(prototypes[n]) or 1) for n in names]) if names else None

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(dimensions)
        for batch in texts:
            found, scores = [], []
            for value in batch:
                vector = encoder.encode(value.as_py() or "") if names else None
                if vector is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                cosines = table @ vector / (np.linalg.norm(vector) or 1)
                best = int(np.argmax(cosines))
                found.append(names[best])
                scores.append(float(np.clip(cosines[best], 0, 1)))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return docs.withColumn(into, F.arrow_udf(predict, PREDICTION).asNondeterministic()(text))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_language(docs.drop("lang"), learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
