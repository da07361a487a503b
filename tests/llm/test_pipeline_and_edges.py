"""The corpus pipeline stage by stage, and operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from probelens.llm import decontamination, language, near_duplicates, privacy, toxicity, warc

SAID = {"en": "the quick brown fox jumps over the lazy dog and then runs on through the dark forest to the old mill",
        "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft dann durch den dunklen Wald zur alten Mühle"}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(SAID[lang].split()) for _ in range(n))


def documents(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "web", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_unknown_languages_are_dropped_and_missing_ones_filled(spark):
    docs = documents(spark, [prose(1, 40), prose(2, 40, "de"), prose(3, 40), "12 34 !", None, ""], {0: "en", 1: "de"})
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(0, "en"), (1, "de"), (2, "en")} and kept.columns == docs.columns


def test_one_document_of_each_group_stays(spark):
    one, other = prose(4, 50), prose(5, 50)
    docs = documents(spark, [one, other, one, one + " mill", None, None, ""])
    docs = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 4"))
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6] and kept.columns == docs.columns


def test_benchmark_passages_are_dropped(spark, scratch):
    item = prose(6, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [f"{item} end", prose(7, 60), None, prose(8, 600) + " " + item])
    kept = corpus_pipeline.without_benchmark(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3] and kept.columns == docs.columns


def test_personal_data_is_masked_with_or_without_a_length(spark):
    # The address is made up.
    docs = documents(spark, ["mail joe@x.org now", None, "clean"])
    for some in (docs, docs.drop("n_chars")):
        rows = corpus_pipeline.without_personal_data(spark, some, "").orderBy("doc_id").collect()
        assert [r.text for r in rows] == ["mail [EMAIL] now", None, "clean"]
        assert "n_chars" not in some.columns or [r.n_chars for r in rows] == [16, None, 5]


def test_whole_pipeline(spark, scratch):
    item, mail = prose(9, 30), f"{prose(10, 50)} joe@x.org"  # a made-up address
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [prose(11, 50), prose(11, 50), item, mail, "123", prose(12, 50, "de")], {0: "en", 5: "de"})
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(rows) == {0, 3, 5} and all(r.round_trip and r.n_tokens == len(r.token_ids) > 0 for r in rows.values())
    assert [rows[i].lang for i in (0, 3, 5)] == ["en", "en", "de"]


def test_an_id_with_several_texts_is_one_document(spark):
    a, b = prose(13, 40), prose(14, 40)
    rows = [(3, a), (5, a), (5, b), (7, b), (8, ""), (8, b), (9, ""), (None, a)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.component for r in found.collect()} == {3: 3, 5: 3, 7: 3, 8: 3, 9: 9, None: None}


def test_pages_of_one_template(spark):
    draw, shared = random.Random(6), " ".join(f"t{i}" for i in range(30))
    texts = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(draw.choice([2, 3, 4, 12]))) + " " + shared for _ in range(60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if len(x & sets[j]) >= 0.8 * len(x | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("id").collect()
    assert [r.component for r in found] == group and 1 < len(set(group)) < 60


def test_contamination_equals_a_search_for_every_window(spark):
    draw = random.Random(8)
    items = [" ".join(draw.choice("abcde") for _ in range(draw.choice([2, 13, 15]))) for _ in range(12)]
    texts = [" ".join(draw.choice("ABcde") for _ in range(300)) + draw.choice(["", f", {draw.choice(items)}."]) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in decontamination.find_contamination(documents(spark, texts), table).collect():
        words, hit, held = re.findall(r"[0-9a-z]+", row.text.lower()), set(), set()
        for item_id, item in enumerate(items):
            own = item.split()
            for window in {tuple(own[i:i + 13]) for i in range(max(1, len(own) - 12))}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        held.add(str(item_id))
        assert (row.contamination.n_hit, sorted(row.contamination["items"])) == (len(hit), sorted(held))


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """The patterns as they are stated, in code points."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(m) -> str:
        return re.sub("[^0-9]", "", m[0])

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, passes) in kinds.items() for m in re.finditer(pattern, text) if passes(m)]


def test_personal_data_equals_the_plain_patterns():
    draw = random.Random(9)
    for _ in range(20_000):
        text = "".join(draw.choice(["1", "4", "0", "25", ".", ".", "-", " ", "+", "(", "a", "@", "a@b.c", "é"]) for _ in range(draw.randrange(40)))
        data = text.encode()
        found = [(kind, len(data[:a].decode()), len(data[:b].decode())) for kind, a, b in privacy.personal_data(data)]
        assert found == plain_personal_data(text), text
    assert privacy.personal_data(b"1.2.3." + b"0" * 5000) == [("ip", 0, 5006)]


def test_language_profiles_are_bound_and_bundled():
    """A text's vector is the sum over its letter triples of the rotated and multiplied letter vectors."""
    encoder, text = language.TextEncoder(64), " aba ab "
    want = sum(np.roll(encoder.letter(ord(a)).astype(int), 2) * np.roll(encoder.letter(ord(b)), 1) * encoder.letter(ord(c))
               for a, b, c in zip(text, text[1:], text[2:]))
    assert (encoder.encode("Aba, ab!") == want).all()


@pytest.mark.parametrize("seed", range(30))
def test_segments_one_by_one(seed):
    """Every segment, found by taking the best one and going on left and right of it."""
    draw = random.Random(seed)
    scores = [draw.uniform(-1, 1) for _ in range(14)]

    def best(a: int, b: int) -> list[tuple[int, int]]:
        found = [(sum(scores[i:j]), i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not found or max(found)[0] <= 0:
            return []
        _, i, j = max(found)
        return [*best(a, i), (i, j - 1), *best(j, b)]

    assert [(a, b) for a, b, _ in toxicity.segments(scores, [0] * 14)] == best(0, 14)


def test_many_alternating_scores_take_no_time():
    start = time.process_time()
    assert len(toxicity.segments([1.0, -1.0] * 100_000, [0] * 200_000)) == 100_000
    assert time.process_time() - start < 5


def test_damaged_revisits_are_reported_and_pages_need_no_id(spark, scratch):
    pages = [(1, "u", "same"), (2, "v", "same"), (None, "w", "same"), (None, None, None)]
    archives = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    rows = warc.read_warc(archives).collect()
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert sorted((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes) for r in rows) == [
        ("", "response", None, 0), ("", "response", None, 4), ("1", "response", None, 4), ("2", "revisit", "1", 4)]
    assert all(r.digest_ok for r in rows) and {r.payload_digest for r in rows if r.payload_bytes} == {digest}
    import gzip
    import io
    with gzip.open(archives.first()["path"].removeprefix("file:")) as source:
        records = source.read().split(b"WARC/1.1\r\n")[1:]
    # The revisit with another length of the page it stands for.
    damaged = [b"WARC/1.1\r\n" + (r.replace(b"html; charset=utf-8\r\nContent-Length: 4", b"html; charset=utf-8\r\nContent-Length: 5")
                                  if b"Type: revisit" in r else r) for r in records]
    found = warc.read_archive(io.BytesIO(b"".join(map(gzip.compress, damaged))))
    assert {r["record_id"]: r["digest_ok"] for r in found if r["record_id"]} == {"1": True, "2": False}
