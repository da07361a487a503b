"""Personal data: find it by pattern, and find the words that give it away.

Addresses, card and phone numbers are found by pattern.  Masking them is not
enough when the words around them point to the same person or account.  How
much a word tells about such an entity is estimated from the whole corpus: the
pointwise mutual information of word and entity, as a share of the information
in the entity itself.  At 1, the word occurs only with the entity and reveals
it fully.  As a few meetings may be chance, the estimate is lowered by a
discount that shrinks with their number.  Words above a threshold are
generalised, and above a second one removed, in the texts that hold the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import broadcast_if_small, code_points, read_table, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Shares of an entity's information from which a word is generalised or removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.98
# Taken off the disclosure of a word that meets the entity once, half of it at two meetings, and so on:
# the fewer they are, the likelier is chance.
DISCOUNT = 0.25
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 50_000

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _passes_luhn(digits: bytes) -> bool:
    total = sum(d - 48 for d in digits[-1::-2]) + sum(sum(divmod(2 * (d - 48), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    end = at = 0
    while (at := text.find(b"@", max(at, end))) >= 0:
        before = text[max(end, text.rfind(b"@", end, at) + 1):at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            end = domain.end()
            yield at - local, end
        at += 1


def personal_data(text: bytes) -> list[tuple[str, int, int]]:
    """Kind and byte offsets of all data found by pattern, in the order of KINDS and then by place.

    Matches of a kind don't overlap.  One that fails its check (IP parts over
    255, a card number's length and Luhn digit, the length of a phone number)
    is dropped as a whole.
    """
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip(b"0") or b"0" for part in m[0].split(b".")]
        if all(len(part) < 4 and int(part) < 256 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].translate(None, _NOT_DIGITS)) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if b"+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= len(m[0].translate(None, _NOT_DIGITS)) <= 15]
    return found


def _corpus_terms(docs: DataFrame) -> DataFrame:
    """Rows of two kinds, by what is null.

    Word and n: texts that hold the word, each of its copies adding its
    ``weight``.  The others: what a text with an entity holds.
    """
    schema = pa.schema([("word", pa.binary()), ("n", pa.float64()), ("text_key", pa.int64()),
                        ("entities", pa.list_(pa.binary())), ("words", pa.list_(pa.binary()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, float] = {}
        for batch in batches:
            held = []
            for key, value, weight in zip(batch.column("text_key").to_pylist(), batch.column("text"),
                                          batch.column("weight").to_pylist()):
                text = value.as_py()
                spans = personal_data(text)
                around = bytearray(text.lower())
                for _, a, b in spans:  # what is masked anyway is no context
                    around[a:b] = b" " * (b - a)
                words = set(_WORD.findall(bytes(around)))
                for word in words:
                    counts[word] = counts.get(word, 0.0) + weight
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict(_counted(counts), schema=schema)
                    counts.clear()
                if spans:
                    entities = {kind.encode() + b":" + (text[a:b].lower() if kind in ("email", "ip")
                                                        else text[a:b].translate(None, _NOT_DIGITS)) for kind, a, b in spans}
                    held.append((None, None, key, list(entities), list(words)))
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
        yield pa.RecordBatch.from_pydict(_counted(counts), schema=schema)

    return docs.mapInArrow(read, "word binary, n double, text_key long, entities array<binary>, words array<binary>")


def _counted(counts: dict[bytes, float]) -> dict[str, list]:
    none = [None] * len(counts)
    return {"word": list(counts), "n": list(counts.values()), "text_key": none, "entities": none, "words": none}


def revealing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_key, terms): for the texts that hold an entity, the words that disclose it and how much.

    text_key is the text's xxhash64.  A word meets an entity wherever both are
    in one text.  All counts are of different texts in ``docs``, so that copies
    change nothing; null texts hold nothing.
    """
    read = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).cast("binary").alias("text")).where("text is not null")
    keys = stored(read.groupBy("text_key").agg(F.count("*").alias("copies")), "texts")
    total = keys.count()
    copied = broadcast_if_small(keys.where("copies > 1"))
    weighted = read.join(copied, "text_key", "left").select("text_key", "text", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    rows = stored(_corpus_terms(weighted), "terms")

    def may_disclose(n_entity: F.Column) -> F.Column:
        """False if no number of meetings would be enough, so that leaving the row out changes nothing."""
        return _disclosure(F.least(n_entity, "n_word"), n_entity, F.col("n_word"), total) >= GENERALISE_FROM

    # Entities of the same texts meet the same words: they are one group, known by its texts' hashes.
    texts = rows.where("text_key is not null").select("text_key", F.explode("entities").alias("entity")).distinct()
    entities = texts.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor("text_key").alias("a"),
                                           F.bit_xor(F.xxhash64("text_key", F.lit(1))).alias("b"))
    entities = entities.where((F.col("n_entity") < total) & (1 - DISCOUNT / F.col("n_entity") >= GENERALISE_FROM))
    group = ["n_entity", "a", "b"]
    groups = stored(texts.join(entities, "entity").select("text_key", *group).distinct(), "groups")
    most = groups.agg(F.max("n_entity")).first()[0] or 1
    words = stored(rows.where("word is not null").groupBy("word").agg(F.round(F.sum("n")).alias("n_word"))
                   .where(may_disclose(F.lit(most))), "words")
    held = (rows.where("text_key is not null").join(groups.select("text_key").distinct(), "text_key", "left_semi")
            .select("text_key", F.explode("words").alias("word")).join(broadcast_if_small(words), "word").distinct())
    disclosed = (held.join(groups, "text_key").where(may_disclose(F.col("n_entity")))
                 .groupBy(*group, "word", "n_word").agg(F.count("*").alias("n_both"))
                 .select(*group, "word", _disclosure(F.col("n_both"), F.col("n_entity"), F.col("n_word"), total).alias("disclosure"))
                 .where(F.col("disclosure") >= GENERALISE_FROM))
    return (groups.join(disclosed, group).groupBy("text_key", "word")
            .agg(F.max("disclosure").alias("disclosure")).groupBy("text_key")
            .agg(F.collect_list(F.struct("word", "disclosure")).alias("terms")))


def _disclosure(n_both: F.Column, n_entity: F.Column, n_word: F.Column, total: int) -> F.Column:
    """Share of the entity's information in the word, discounted; null for an entity that all texts hold.

    Mutual information over the entity's own comes down to this.
    """
    return 1 - F.try_divide(F.log(n_word / n_both), F.log(total / n_entity)) - DISCOUNT / n_both


def _general(word: bytes, disclosure: float) -> bytes:
    if disclosure >= REMOVE_FROM:
        return b""
    return b"[NUMBER]" if word.isdigit() else b"[NAME]" if word[:1].isupper() else b"[WORD]"


def _masked(text: bytes, spans: list[tuple[int, int, bytes]]) -> bytes:
    """Replace spans; of overlapping ones, the first and longest names the whole."""
    out, end = [], 0
    for a, b, new in sorted(spans, key=lambda s: (s[0], -s[1])):
        if a >= end:
            out += [text[end:a], new]
        end = max(end, b)
    return b"".join([*out, text[end:]])


def sanitise(docs: DataFrame, text: str = "text", into: str = "privacy") -> DataFrame:
    """``docs`` with a struct column ``into``: all spans found, and the text without them.

    spans have a kind of KINDS or ``term``, ordered by kind and then start, as
    offsets in code points, end exclusive.  A null text has no spans and stays
    null.  Repeated rows are treated alike; an existing column ``into`` is
    replaced.
    """
    key = "_text_key"
    terms = stored(revealing_terms(docs, text), "disclosed").select(F.col("text_key").alias(key), F.col("terms").alias("_terms"))
    joined = docs.withColumn(key, F.xxhash64(text)).join(broadcast_if_small(terms), key, "left")

    def mask(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, disclosed in columns:
            all_spans, clean = [], []
            for value, told in zip(texts, disclosed):
                data = value.as_py()
                if data is None:
                    all_spans.append([])
                    clean.append(None)
                    continue
                spans = personal_data(data)
                new = [(a, b, b"[%s]" % kind.upper().encode()) for kind, a, b in spans]
                if told.is_valid:
                    share = {t["word"]: t["disclosure"] for t in told.as_py()}
                    for m in _WORD.finditer(data):
                        if m[0].lower() in share and not any(a < m.end() and m.start() < b for _, a, b in spans[:len(new)]):
                            new.append((*m.span(), _general(m[0], share[m[0].lower()])))
                    spans += [(TERM, a, b) for a, b, _ in new[len(spans):]]
                at = code_points(data) if spans and not data.isascii() else None
                all_spans.append([{"kind": k, "start": a if at is None else int(at[a]), "end": b if at is None else int(at[b])}
                                  for k, a, b in spans])
                clean.append(_masked(data, new) if new else data)
            yield pa.StructArray.from_arrays([pa.array(all_spans, _ARROW_SPANS), pa.array(clean, pa.binary()).cast(pa.string())],
                                             ["spans", "text"])

    found = F.arrow_udf(mask, f"struct<spans: {SPANS}, text: string>").asNondeterministic()
    return joined.withColumn(into, found(F.col(text).cast("binary"), F.col("_terms"))).drop(key, "_terms")


def _count(spans: F.Column, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_privacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those found by pattern."""
    spans = F.col("privacy.spans")
    found = sanitise(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count(spans, kind) for kind in KINDS],
                        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
                        _joined(spans).alias("spans"))
