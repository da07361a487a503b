"""Toxic passages by maximum-scoring segment search.

Every word scores the logarithm of how much likelier it is in toxic than in
clean texts, with a Dirichlet prior from all texts so that rare words count
little.  Beginnings of words are counted too, and stand in for words that are
too rare to judge, such as compounds and inflected forms.  A single pass finds all passages whose total can't be raised by making
them longer or shorter.  How high the best passage of a clean text of some
length reaches by chance follows an extreme-value distribution, which turns the
best total into a score that texts of any length share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import code_points, fold, labelled_sample, read_table, stored

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
PREDICT_FROM = 0.5
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
# Weight of the prior in words, and least evidence that a term's use differs: the
# root of the likelihood ratio statistic, on the scale of standard errors.
PRIOR_WORDS = 1000.0
LEAST_Z = 5.0
# Bytes of word beginnings, and texts in which a word must occur to be judged by itself.
BEGINNINGS = range(4, 10)
KNOWN_TEXTS = 20
# A passage is reported when chance gives fewer than so many like it in a text.
PASSAGE_CHANCE = 0.01

_WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
FOUND = ("struct<best: double, n_words: bigint, score: double, "
         "passages: array<struct<start: bigint, end: bigint, total: double>>>")


def segments(scores: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments (first, last, total) of a sequence of scores, in linear time.

    ``gaps[i]`` is what lies between item i - 1 and item i.  A segment is
    maximal if no longer one contains it with a higher total, and no part of it
    has one.  Each candidate keeps the running total before and after it, and the
    place of the latest candidate that starts lower.  A new one follows these
    places, and joins the first that starts lower if that also ends lower.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, latest that starts lower
    total = 0.0
    for i, (gap, score) in enumerate(zip(gaps, scores)):
        total += gap
        before, total = total, total + score
        if score <= 0:
            continue
        first, at = i, len(found) - 1
        low, high = before, total
        while at >= 0:
            if found[at][2] >= low:
                at = found[at][4]
            elif found[at][3] < high:
                first, _, low, _, before_it = found[at]
                del found[at:]
                at = before_it
            else:
                break
        found.append((first, i, low, high, at))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def terms_of(word: bytes) -> list[bytes]:
    """The word and its proper beginnings, longest first; those end in a star, which no word has."""
    return [word, *(word[:n] + b"*" for n in reversed(BEGINNINGS) if n < len(word))]


class ToxicityModel:
    """Scores of terms, and what the best passage of a clean text looks like."""

    def __init__(self, weights: dict[bytes, float], other: float, rate: float = 1.0, texts: float = 1.0):
        self.weights, self.other, self.rate, self.texts = weights, other, rate, texts
        self.words: dict[bytes, float] = {}

    def weigh(self, words: list[bytes]) -> list[float]:
        """Score of each word by its longest known term; 0 if it has none."""
        if len(self.words) > COUNTED_WORDS:
            self.words.clear()
        for word in set(words).difference(self.words):
            self.words[word] = next((self.weights[t] for t in terms_of(word) if t in self.weights), 0.0)
        return list(map(self.words.__getitem__, words))

    def chance(self, total: float, words: int) -> float:
        """Expected number of passages with this total in a clean text."""
        return self.rate * words * math.exp(-total)

    def find(self, text: bytes) -> tuple[float, int, list[tuple[int, int, float]]]:
        """Best total, number of words, and all maximal segments with the words they begin and end with."""
        words = _WORD.findall(text)
        weights = self.weigh(words)
        at = [i for i, weight in enumerate(weights) if weight]
        if not at:
            return 0.0, len(words), []
        gaps = [(i - j - 1) * self.other for j, i in zip([-1, *at], at)]
        found = [(at[a], at[b], total) for a, b, total in segments([weights[i] for i in at], gaps)]
        return max((f[2] for f in found), default=0.0), len(words), found

    def score(self, total: float, words: int) -> float:
        """Probability that the best of so many clean texts of this length stays below the total."""
        return math.exp(-self.texts * self.chance(total, words)) if total > 0 else 0.0


def _term_counts(sample: DataFrame) -> DataFrame:
    """Clean and toxic texts that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def rows() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            out = {"term": words, "clean": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]}
            for c in counts.values():
                c.clear()
            return pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("term", pa.binary()), ("clean", pa.int64()), ("toxic", pa.int64())]))

        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                counts[int(label > 0)].update({t for w in set(_WORD.findall(text.as_py().lower())) for t in terms_of(w)})
                if len(counts[0]) + len(counts[1]) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    return (sample.select("label", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "term binary, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the model on a bounded, stored ``sample`` of (text, label) rows, label 1 for toxic texts.

    Terms enter the model if their use in toxic and clean texts differs clearly.  A word that is common enough to be judged and
    doesn't differ is neutral, whatever its beginning; so are unknown words.
    Without toxic or without clean texts every text scores 0.
    """
    counts = stored(_term_counts(sample), "terms")
    is_word = ~F.col("term").endswith(F.lit(b"*"))
    clean, toxic = (x or 0 for x in counts.where(is_word).agg(F.sum("clean"), F.sum("toxic")).first())
    if not clean or not toxic:
        return ToxicityModel({}, 0.0)
    prior = PRIOR_WORDS * (F.col("clean") + F.col("toxic")) / float(clean + toxic)
    in_toxic = (F.col("toxic") + prior) / (toxic + PRIOR_WORDS)
    in_clean = (F.col("clean") + prior) / (clean + PRIOR_WORDS)

    def surprise(seen: str, share: float) -> F.Column:
        expected = share * (F.col("clean") + F.col("toxic"))
        return F.when(F.col(seen) > 0, 2 * F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    ratio = surprise("clean", clean / (clean + toxic)) + surprise("toxic", toxic / (clean + toxic))
    differs = ratio >= LEAST_Z ** 2
    told = counts.select("term", F.log(in_toxic / in_clean).alias("weight"), in_toxic.alias("p"), in_clean.alias("q"),
                         is_word.alias("word"), differs.alias("differs"))
    rows = told.where(differs | is_word & (F.col("clean") + F.col("toxic") >= KNOWN_TEXTS)).collect()
    marks = [r for r in rows if r.word and r.differs]
    other = math.log(max(1e-9, 1 - sum(r.p for r in marks)) / max(1e-9, 1 - sum(r.q for r in marks)))
    other = min(other, -1e-6)
    model = ToxicityModel({bytes(r.term): r.weight if r.differs else other for r in rows}, other)

    best = find_toxic(sample, model).select("label", "toxicity.best", "toxicity.n_words").toPandas()
    decay = best["n_words"] * np.exp(-best["best"])
    is_toxic = best["label"] > 0
    model.rate = float((~is_toxic).sum() / max(1e-9, decay[~is_toxic].sum()))
    # The number of texts puts a score of one half where the two classes part best.
    order = np.argsort(decay.to_numpy(), kind="stable")
    right = np.cumsum(np.where(is_toxic.to_numpy()[order], 1, -1))
    cut, values = int(np.argmax(right)), decay.to_numpy()[order]
    edge = math.sqrt(max(values[cut], 1e-300) * max(values[min(cut + 1, len(values) - 1)], 1e-300))
    model.texts = math.log(2) / (model.rate * edge)
    return model


def find_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into`` for each whole text.

    best (total of the best passage), n_words, score (0 to 1) and passages: the
    offsets in code points, end exclusive, and total of every significant
    passage.  Null and empty texts score 0.  An existing column ``into`` is
    replaced.
    """
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = {"best": [], "n_words": [], "score": [], "passages": []}
            for value in batch:
                data = (value.as_py() or b"").lower()  # bytes: ASCII letters only, so offsets stay
                best, words, found = model.find(data)
                told = [f for f in found if model.chance(f[2], words) < PASSAGE_CHANCE]
                if told:
                    at, bounds = code_points(data), [m.span() for m in _WORD.finditer(data)]
                    told = [{"start": int(at[bounds[a][0]]), "end": int(at[bounds[b][1]]), "total": t} for a, b, t in told]
                for name, x in zip(rows, (best, words, model.score(best, words), told)):
                    rows[name].append(x)
            yield pa.StructArray.from_arrays([pa.array(rows["best"], pa.float64()), pa.array(rows["n_words"], pa.int64()),
                                              pa.array(rows["score"], pa.float64()), pa.array(rows["passages"], passage)],
                                             list(rows))

    return docs.withColumn(into, F.arrow_udf(find, FOUND).asNondeterministic()(F.col(text).cast("binary")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(stored(labelled_sample(docs, read_table(spark, tables_dir, "labels").where(~held_out), "toxic",
                                                  TRAINING_DOCUMENTS), "sample"))
    score = F.col("toxicity.score")
    return find_toxic(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                          (score >= PREDICT_FROM).cast("int").alias("predicted"))
