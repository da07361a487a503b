"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline
from probelens.llm import bpe, decontamination, language, near_duplicates, privacy, quality, toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


def table(spark, texts, **extra):
    names = "".join(f", {k} string" for k in extra)
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)], f"doc_id long, text string{names}")


def test_contamination_finds_windows_and_their_place(spark):
    item = prose(1, 20)
    texts = [f"É {item.upper()}! end", item[:30], None, "", prose(2, 400) + " " + item, "short one"]
    items = spark.createDataFrame([(7, item), (8, "Short, one"), (9, None), (10, "--")], "item_id long, text string")
    docs = table(spark, texts, contamination="clash")
    for block_words in (10, 1000):  # in several blocks, and in one
        rows = {r.doc_id: r.contamination for r in decontamination.find_contamination(
            docs, items, block_words=block_words).collect()}
        assert [rows[i].n_hit for i in range(6)] == [20, 0, 0, 0, 20, 2]
        assert rows[0]["items"] == ["7"] and rows[5]["items"] == ["8"]
        [span] = rows[0].spans
        assert texts[0][span.start:span.end] == item.upper()
    found = decontamination.find_contamination(docs, items).where(decontamination.is_contaminated())
    assert {r.doc_id for r in found.collect()} == {0, 5}
    assert decontamination.find_contamination(docs, items.limit(0)).where("contamination.n_hit > 0").count() == 0


def jaccard_components(texts: list[str | None], n: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(5), [None, "", "  ", "one", "One", "one two"]
    for seed in range(12):
        words = prose(seed, draw.choice([8, 60, 200])).split()
        for _ in range(5):  # a chain of edits, around the threshold
            texts.append(" ".join(words))
            for _ in range(draw.randrange(1 + len(words) // 40)):
                words[draw.randrange(len(words))] = "edit" + str(draw.random())
    got = near_duplicates.near_duplicates(table(spark, texts, component="clash"))
    assert [r.component for r in got.orderBy("id").collect()] == jaccard_components(texts, 5, 80)
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_tokens_equal_the_reference_encoder_and_decode_again(spark):
    import tiktoken
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "It's  fine\n\n 123 été 世界 🙂<|endoftext|>", "a" * 5000, "ab" * 3000, " \t\n ", prose(3, 300)]
    rows = bpe.decode_tokens(bpe.encode_tokens(table(spark, texts, decoded="clash"), ranks), ranks).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [known.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]


def test_language_of_unseen_texts(spark):
    said = {"en": "the quick brown fox jumps over the lazy dog and runs through the forest",
            "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald"}
    known = spark.createDataFrame([(lang, t) for lang, t in said.items()] + [(None, "x"), ("fr", None)], "lang string, text string")
    texts = ["the dog and the fox", "DER HUND und der Fuchs", None, "", "12 34 !"]
    found = language.identify_language(table(spark, texts, language="clash"), language.learn_prototypes(known))
    assert [r.language.lang for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert language.identify_language(table(spark, texts), {}).where("language.lang <> 'und'").count() == 0


def test_unlabelled_documents_are_kept(spark):
    docs = table(spark, ["the dog", "é", "12 34 !", "", None], lang=None)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(0, "the dog", None), (1, "é", None)]


def test_personal_data_and_the_words_that_reveal_it(spark):
    # Addresses and numbers are made up.
    text = "é mail a.b@c.org, ip 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111, call +44 (0)20 7946 0958."
    assert [text.encode()[a:b].decode() for _, a, b in privacy.personal_data(text.encode())] == [
        "a.b@c.org", "10.0.0.1", "4111 1111 1111 1111", "+44 (0)20 7946 0958"]
    others = [prose(i, 30) for i in range(40)]
    told = [f"{others[i][:60]} the Zorblatt account is joe@x.org {others[i + 9][:60]}" for i in range(4)]
    rows = privacy.sanitise(table(spark, [None, "", *told, *others], privacy="clash")).orderBy("doc_id").collect()
    assert rows[0].privacy.text is None and rows[1].privacy.text == ""
    for row in rows[2:6]:
        assert "Zorblatt" not in row.privacy.text and "joe@x.org" not in row.privacy.text
        assert "[EMAIL]" in row.privacy.text and "term" in {s.kind for s in row.privacy.spans}
    assert [r.privacy.text for r in rows[6:]] == others


def masked(spark, texts: list[str]) -> list[str]:
    return [r.privacy.text for r in privacy.sanitise(table(spark, texts)).orderBy("doc_id").collect()]


def test_two_meetings_reveal_a_name_and_one_does_not(spark):
    # Names and addresses are made up.
    others = [prose(i, 30) for i in range(60)]
    texts = [f"{others[i]} Zorblatt joe@x.org {others[i + 9]}" for i in range(2)] + [f"{others[5]} Quimbly ann@x.org {others[6]}"]
    found = masked(spark, texts + others)
    assert all("[NAME] [EMAIL]" in t for t in found[:2])
    assert "Quimbly [EMAIL]" in found[2] and found[3:] == others


def test_copies_of_a_text_hide_no_name(spark):
    # Names and addresses are made up.
    others = [prose(i, 30) for i in range(60)]
    texts = [f"{others[i]} Zorblatt joe@x.org {others[i + 9]}" for i in range(4)]
    assert all("Zorblatt" not in t for t in masked(spark, texts + [texts[0]] * 300 + others))


def test_short_and_distant_names_are_masked(spark):
    # Names and addresses are made up.
    others = [prose(i, 60) for i in range(60)]
    texts = [f"Dear Kim, {others[i]} {others[i + 9]} joe@x.org" for i in range(4)]
    found = masked(spark, texts + others)
    assert all("Kim" not in t and others[i] in t for i, t in enumerate(found[:4])) and found[4:] == others


def test_quality_and_toxicity_on_unseen_texts(spark):
    good, bad = [prose(i, 80) for i in range(60)], [prose(i, 80).replace(" ", "$$ ") for i in range(60)]
    rude = [t.replace(" ", " dimwit ", 12) for t in good]  # made up as an insult
    sample = spark.createDataFrame([(i, t, int(i < 50)) for i, t in enumerate(good[:50] + bad[:50])], "id long, text string, label int")
    scored = quality.score_quality(table(spark, [good[55], bad[55], None, ""]), quality.learn_quality(sample)).orderBy("doc_id")
    score = [r.quality for r in scored.collect()]
    assert score[0] > 0.8 and score[1] < 0.2 and all(0 <= s <= 1 for s in score)
    sample = spark.createDataFrame([(t, int(i >= 50)) for i, t in enumerate(good[:50] + rude[:50])], "text string, label int")
    model = toxicity.learn_toxicity(sample)
    found = [r.toxicity for r in toxicity.find_toxic(table(spark, [rude[55], good[55], None, ""]), model).orderBy("doc_id").collect()]
    assert found[0].score > 0.5 and found[0].passages and max(f.score for f in found[1:]) < 0.5
    assert toxicity.learn_toxicity(sample.limit(0)).weights == {}


@pytest.mark.parametrize("seed", range(20))
def test_segments_are_the_best_disjoint_ones(seed):
    draw = random.Random(seed)
    scores = [draw.choice([-3, -2, -1, 1, 2, 3]) for _ in range(12)]

    def best(a: int, b: int) -> list[tuple[int, int, int]]:
        """Take the best and shortest segment, then go on left and right of it."""
        found = [(sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not found or max(found)[0] <= 0:
            return []
        total, _, i, j = max(found, key=lambda f: (f[0], f[1], -f[2]))
        return [*best(a, i), (i, j - 1, total), *best(j, b)]

    assert sum(t for *_, t in toxicity.segments(scores, [0] * 12)) == sum(t for *_, t in best(0, 12))


def test_a_bpe_encoder_is_freed_without_garbage_collection():
    import gc
    import weakref

    gc.disable()
    try:
        encoder = bpe.PairEncoder({b"a": 0, b"b": 1, b"ab": 2})
        assert encoder.encode(b"abba") == (2, 1, 0)
        left = weakref.ref(encoder)
        del encoder
        assert left() is None
    finally:
        gc.enable()
