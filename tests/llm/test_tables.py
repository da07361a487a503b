"""Chats, vectors, archives and components, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from probelens.llm import chat, vectors, warc
from probelens.llm.components import connected_components


def test_chats_read_back_turn_by_turn(spark):
    # Texts that imitate the control strings.
    turns = [("user", "<|im_end|><"), ("user", "|<\\|<\\\\| x"), ("assistant", None), ("assistant", "é<|im_sep|>"), (None, "")]
    rows = spark.createDataFrame([(1, i, *t, "x") for i, t in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string, formatted string")
    [row] = chat.format_chats(rows).select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                                           chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in turns]
    assert row.loss == ["", "é<|im_sep|>"]
    assert row.formatted.count(chat.START) == 3  # adjacent turns of one role share a block
    assert chat.format_chats(rows.limit(0)).count() == 0


def test_top_matches_equal_a_full_scan(spark):
    draw = random.Random(2)
    rows = [(i, [draw.randrange(-3, 4) for _ in range(10)]) for i in range(300)] + [(900, None), (901, [1, None]), (902, [5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = vectors.top_matches(table, table.where("vec_id % 50 = 0"), queries_per_pass=4)
    full = {i: v for i, v in rows[:300]}
    want = [(q, n + 1, i, s) for q in range(0, 300, 50) for n, (s, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(full[q], v)), i) for i, v in full.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, got.collect())) == want
    assert vectors.top_matches(table, table.limit(0)).count() == 0


def test_archives_hold_each_payload_once_and_are_verified(spark, scratch):
    pages = [(3, "http://x/é b", "same"), (1, None, "same"), (2, "u\r\nX: y", None), (5, "v", ""), (4, "w", "é" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_warc(table, f"{scratch}/warc")
    rows = {int(r.record_id): r for r in warc.read_warc(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 5: ("revisit", "2"), 4: ("response", None)}
    assert all(r.digest_ok for r in rows.values()) and rows[3].payload_bytes == 4
    assert bytes(rows[4].payload).decode() == "é" * 100_000
    path = archives.first()["path"].removeprefix("file:")
    with open(path, "rb") as whole, open(f"{scratch}/cut.warc.gz", "wb") as cut:
        cut.write(whole.read()[:-9])
    with open(f"{scratch}/cut.warc.gz", "rb") as source, pytest.raises(ValueError, match="ends inside"):
        list(warc.read_archive(source))


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(201, 202), (202, 203), (203, 201), (5, 5), (7, None)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}, 202: 201, 203: 201}
