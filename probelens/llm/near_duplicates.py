"""Near duplicates: documents whose sets of word shingles overlap (Jaccard similarity).

The join is exact and never looks at all pairs:

* Documents with equal sets become one node.
* Two similar sets share a shingle among their first few, when all sets are
  sorted in one common order.  Shingles that many documents hold come last in
  that order, so common passages seldom bring documents together.
* Within the documents that share such a shingle, each is first compared with
  one of them only.  That settles large groups of copies in linear work.
* Documents that are still apart meet in tiles of one shingle and two adjacent
  size bands.  How late the shingle comes in a set bounds what the set may share
  after it, so classes of equal size and place are compared first.  Pages that
  have no more than a long template in common are ruled out there.  Each set has a bitmap of hashed shingles; the bits in which two
  bitmaps differ bound the overlap from above.  Pairs that may still be similar
  are compared exactly, by intersecting sorted arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.common import broadcast_if_small, read_table, stored
from probelens.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Shingles are counted in 2^20 buckets by the highest bits of their hash.
BUCKET_BITS = 20
BUCKETS_TOGETHER = 4096
# Shingles that a task counts at once.
COUNTED_AT_ONCE = 250_000

_LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x5851F42D4C957F2D
_IN_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SKETCH = "struct<n: int, same: binary, first: array<bigint>, signature: array<bigint>>"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Shingler:
    """Sets of hashed word shingles as sorted arrays.

    A word's hash is a polynomial over its bytes, modulo 2^64.  Sums over the
    whole text give the hashes of all its words at once.
    """

    def __init__(self, words: int):
        self.words, self.rise, self.fall = words, _powers(_BASE, 4096), _powers(pow(_BASE, -1, 1 << 64), 4096)

    def word_hashes(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text.lower(), np.uint8)  # bytes: ASCII letters only
        if len(data) > len(self.rise):
            size = 2 * len(data)
            self.rise, self.fall = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * self.rise[:len(data)], out=sums[1:])
        return (sums[edges[1::2]] - sums[edges[::2]]) * self.fall[edges[::2]]

    def shingles(self, text: bytes) -> np.ndarray:
        """Distinct shingles; a text with fewer words is one shingle, one without words has none."""
        hashed = self.word_hashes(text)
        size = min(self.words, len(hashed))
        if not size:
            return hashed
        mixed = np.full(len(hashed) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ hashed[i:len(hashed) - size + 1 + i]) * _MIX[0]
            mixed ^= mixed >> np.uint64(29)
        mixed *= _MIX[1]
        mixed ^= mixed >> np.uint64(32)
        mixed = np.sort(mixed * _MIX[2])
        return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def common_buckets(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How common the shingles of each bucket are, on a scale of powers of two; 0 for rare ones.

    Every shingle of every text is counted.  Rare shingles spread evenly over
    the buckets, so a bucket above its neighbours likely holds a common one.  The
    result, one byte for each bucket, only decides in which order shingles are
    tried.
    """
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, total, held, size = Shingler(words), np.zeros(buckets, np.uint32), [], 0

        def add() -> np.ndarray:
            return np.bincount(_bucket(np.concatenate(held)), minlength=buckets).astype(np.uint32)

        for batch in batches:
            for value in batch.column(0):
                held.append(shingler.shingles(value.as_py()))
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    total += add()
                    held, size = [], 0
        total += add() if held else 0
        parts = total.reshape(-1, BUCKETS_TOGETHER)
        yield pa.RecordBatch.from_pydict({"part": np.arange(len(parts), dtype=np.int32), "counts": [p.tobytes() for p in parts]})

    def stand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        for part, total in sums.items():
            even = np.median(total)
            out = np.flatnonzero(total > even + 2 * math.sqrt(even) + 5)
            yield pa.RecordBatch.from_pydict({"bucket": part * BUCKETS_TOGETHER + out, "above": total[out] - int(even)})

    parts = buckets // BUCKETS_TOGETHER
    common = (docs.select(F.col(text).cast("binary").alias("text")).dropna()
              .mapInArrow(count, "part int, counts binary").repartition(parts // 8, "part")
              .mapInArrow(stand_out, "bucket long, above long").collect())
    scale = np.zeros(buckets, np.uint8)
    for bucket, above in common:
        scale[bucket] = above.bit_length()
    return scale


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bitmap, as longs, of the buckets that hold an odd number of shingles.

    It has at least five bits for seven shingles, enough to tell unrelated sets
    from similar ones; the number is 64 times a power of two.
    """
    width = 64 << (max(0, 5 * len(shingles) - 1) // (7 * 64)).bit_length()
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(text: Column, scale, words: int, percent: int) -> Column:
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler, common = Shingler(words), scale.value
        for batch in texts:
            rows = {"n": [], "same": [], "first": [], "signature": []}
            for value in batch:
                s = shingler.shingles(value.as_py() or b"")
                weight = common[_bucket(s)]
                order = np.lexsort((s, weight)) if weight.any() else slice(None)
                shared = -(-percent * len(s) // 100)  # shingles that any similar set has too
                rows["n"].append(len(s))
                rows["same"].append(xxhash.xxh3_128_digest(s.tobytes()))
                rows["first"].append(s[order][:len(s) - shared + 1].view(np.int64))
                rows["signature"].append(signature(s))
            yield pa.StructArray.from_arrays(
                [pa.array(rows["n"], pa.int32()), pa.array(rows["same"], pa.binary()),
                 pa.array(rows["first"], pa.list_(pa.int64())), pa.array(rows["signature"], pa.list_(pa.int64()))],
                list(rows))
    return F.arrow_udf(sketch, SKETCH).asNondeterministic()(text)


def _similar(a: Column, b: Column, words: int, percent: int) -> Column:
    """Exact comparison of two texts."""
    def compare(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingler, last = Shingler(words), (None, None)
        for left, right in columns:
            found = []
            for x, y in zip(left, right):
                x, y = x.as_py(), y.as_py()
                if y != last[0]:  # pairs often come with the same partner in a row
                    last = (y, shingler.shingles(y))
                s, t = shingler.shingles(x), last[1]
                both = len(np.intersect1d(s, t, assume_unique=True))
                found.append(100 * both >= percent * (len(s) + len(t) - both))
            yield pa.array(found, pa.bool_())
    return F.arrow_udf(compare, "boolean").asNondeterministic()(a, b)


def _links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose texts are similar."""
    def texts(side: str) -> DataFrame:
        wanted = stored(pairs.select(F.col(side).alias("id")).distinct(), "wanted")
        return docs.join(broadcast_if_small(wanted), "id", "left_semi").select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    return (pairs.join(texts("a"), "a").join(texts("b"), "b")
            .where(_similar(F.col("text_a"), F.col("text_b"), words, percent)).select("a", "b"))


def _differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two signatures differ; the wider one is folded to the width of the other."""
    def folded(x: Column, y: Column) -> Column:
        half = F.size(y)
        return F.when(F.size(x) <= half, x).otherwise(
            F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q)))
    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)).cast("long")),
                       F.lit(0).cast("long"), lambda total, n: total + n)


def _sizes_fit(n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * F.least(n_a, n_b).cast("long") >= percent * F.greatest(n_a, n_b).cast("long")


def _may_fit(n_a: Column, n_b: Column, signature_a: Column, signature_b: Column, percent: int) -> Column:
    """Whether sizes and signatures allow the similarity.

    Similar sets differ in at most total - 2 * overlap shingles, and every bit
    that differs is one of them.
    """
    total = n_a.cast("long") + n_b.cast("long")
    return _sizes_fit(n_a, n_b, percent) & (
        (100 + percent) * (total - _differing_bits(signature_a, signature_b)) >= 2 * percent * total)


def _with_signature(rows: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    return rows.join(nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                  F.col("signature").alias(f"signature_{name}")), name)


def _tile_pairs(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different groups that share a shingle and may be similar.

    A tile holds the documents of one shingle whose size is in one band or the
    band below.  The smaller set of a similar pair has the first shingle they
    share among its ``early`` ones, so the others only have to meet smaller sets.
    A document stays in a tile only in a role for which another group has a
    partner there.

    Seen from the first shingle that a pair shares, both sets share nothing
    before it, and at most what follows it.  Similar sets pass that test in the
    tile of this shingle; in others it may fail them.
    """
    own = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9)
    together = Window.partitionBy("shingle", "band")
    bands = F.when(F.col("early"), F.array(own, own + 1)).otherwise(F.array(own))
    larger, smaller = F.col("own") == F.col("band"), F.col("early")

    def partner(role: Column) -> Column:
        group = F.when(role, F.col("grp"))
        return (F.min(group).over(together) != F.col("grp")) | (F.max(group).over(together) != F.col("grp"))

    tiles = (rows.select("shingle", "node", "grp", "n", "place", "early", own.alias("own"), F.explode(bands).alias("band"))
             .repartition("shingle", "band")  # before the roles' groups are added as columns
             .select("shingle", "band", "node", "grp", "n", "place", (larger & partner(smaller)).alias("larger"),
                     (smaller & partner(larger)).alias("smaller"))
             .where("larger or smaller"))
    tiles = stored(tiles, "tiles")

    tile = ["shingle", "band"]

    def classes(name: str, of: str) -> DataFrame:
        return (tiles.where(of).groupBy(*tile, F.col("n").alias(f"n_{name}"), F.col("place").alias(f"place_{name}"))
                .agg(F.min("grp").alias(f"from_{name}"), F.max("grp").alias(f"to_{name}")))

    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")).cast("long")
    several = ~((F.col("from_a") == F.col("to_b")) & (F.col("to_a") == F.col("from_b")))
    hopeful = stored(classes("a", "larger").join(classes("b", "smaller"), tile)
                     .where((F.col("n_a") >= F.col("n_b")) & _sizes_fit(F.col("n_a"), F.col("n_b"), percent) & several
                            & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")).cast("long")))
                     .select(*tile, "n_a", "place_a", "n_b", "place_b"), "hopeful")

    def side(name: str, of: str) -> DataFrame:
        at = [*tile, f"n_{name}", f"place_{name}"]
        members = tiles.where(of).select(*tile, F.col("n").alias(f"n_{name}"), F.col("place").alias(f"place_{name}"),
                                         F.col("node").alias(name), F.col("grp").alias(f"grp_{name}"))
        return members.join(hopeful.select(*at).distinct(), at, "left_semi").join(
            nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}")), name)

    # The left set is the larger one; of two equally large, it has the larger id.
    once = F.struct("n_a", "a") > F.struct("n_b", "b")
    fits = _may_fit(F.col("n_a"), F.col("n_b"), F.col("signature_a"), F.col("signature_b"), percent)
    return (side("a", "larger").join(hopeful, [*tile, "n_a", "place_a"]).join(side("b", "smaller"), [*tile, "n_b", "place_b"])
            .where(once & (F.col("grp_a") != F.col("grp_b")) & fits)
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(id, n_shingles, component) for every row of ``docs``.

    Two documents are linked when their shingle sets share at least ``percent``
    of their union; component is the smallest id that links lead to, the row's
    own included.  Words are what white space separates, ASCII letters in lower
    case.  Null texts and texts without words have no shingles and no links.
    Repeated rows share a component, rows with one id count as one document,
    and a null id has a null component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    scale = spark.sparkContext.broadcast(common_buckets(docs, "text", words))
    sketches = stored(docs.select("id", _sketches(F.col("text"), scale, words, percent).alias("s")).select("id", "s.*"),
                      "sketches")
    nodes = stored(sketches.where("n > 0 and id is not null").groupBy("same")
                   .agg(F.min(F.struct("id", "n", "first", "signature")).alias("s"))
                   .select("same", F.col("s.id").alias("node"), "s.n", "s.first", "s.signature"), "nodes")

    # Every shingle's documents, next to the first of them; one shuffle serves both columns.
    together = Window.partitionBy("shingle")
    early = F.col("n") - F.ceil(2 * percent * F.col("n").cast("long") / (100 + percent) - 1e-9)  # last early place
    shared = stored(nodes.select("node", "n", F.posexplode("first").alias("place", "shingle"))
                    .select("shingle", "node", "n", "place", (F.col("place") <= early).alias("early"),
                            F.min("node").over(together).alias("centre"), F.min_by("n", "node").over(together).alias("n_centre"),
                            F.max("node").over(together).alias("last"))
                    .where("centre <> last").drop("last"), "shared")
    pairs = (shared.where((F.col("node") != F.col("centre")) & _sizes_fit(F.col("n"), F.col("n_centre"), percent))
             .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())
    pairs = _with_signature(_with_signature(pairs, nodes, "a"), nodes, "b")
    pairs = stored(pairs.where(_may_fit(F.col("n_a"), F.col("n_b"), F.col("signature_a"), F.col("signature_b"), percent))
                   .select("a", "b"), "pairs")
    # Ids with several texts, as a rule none, link the sets of these texts.
    several = stored(sketches.where("id is not null").groupBy("id").agg(F.min("same").alias("one"), F.max("same").alias("other"))
                     .where("one <> other").select("id"), "several")
    own = (sketches.where("n > 0").join(broadcast_if_small(several), "id", "left_semi").select("id", "same").distinct()
           .join(nodes.select("same", "node"), "same"))
    own = own.join(own.groupBy("id").agg(F.min("node").alias("b")), "id").select(F.col("node").alias("a"), "b")
    links = _links(pairs, docs, words, percent)
    groups = connected_components(links if several.isEmpty() else links.union(own))

    rows = shared.drop("centre", "n_centre").join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node"))
    late = stored(_tile_pairs(rows, nodes, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    components = stored(connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links(late, docs, words, percent))),
        "components")

    found = nodes.select("same", "node").join(components, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component"))
    found = (sketches.select("id", "n", "same").join(found, "same", "left")
             .select("id", F.col("n").cast("long").alias("n_shingles"),
                     F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")))
    if several.isEmpty():
        return found
    least = stored(found.join(broadcast_if_small(several), "id", "left_semi").groupBy("id").agg(F.min("component").alias("least")), "least")
    return found.join(broadcast_if_small(least), "id", "left").select("id", "n_shingles", F.coalesce("least", "component").alias("component"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by shingles of four words and a similarity of 0.85."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
