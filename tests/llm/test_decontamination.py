"""Benchmark passages against a search through all places of all texts, and the work that frequent phrases take."""

from __future__ import annotations

import random
import time

from sensorflow.llm import decontamination
from sensorflow.llm.decontamination import WINDOW, benchmark_passages, index, passages


def searched(text: str, items: list[tuple[int, str]], shortest: int = 8) -> list[tuple[int, int, int, int]]:
    words, best = text.split(), {}
    for item_id, item in items:
        own = item.split()
        width = min(WINDOW, len(own))
        for shift in range(-len(own), len(words)):
            same = [0 <= i + shift < len(words) and w == words[i + shift] for i, w in enumerate(own)]
            good = [i for i in range(len(own) - width + 1) if 5 * sum(same[i:i + width]) >= (4 if width >= shortest else 5) * width]
            if good:
                a, b = good[0], good[-1] + width
                place = (-sum(same[a:b]), max(0, a + shift), min(len(words), b + shift))
                best[item_id] = min(best.get(item_id, place), place)
    return sorted((i, a, b, -n) for i, (n, a, b) in best.items())


def test_passages_equal_a_search_of_every_place(monkeypatch):
    rng = random.Random(8)
    for slice_size in (5, 2_000_000):  # of hits and words held at once
        monkeypatch.setattr(decontamination, "SLICE", slice_size)
        for _ in range(150):
            letters = "abcdefgh"[:rng.choice([3, 8])]
            items = [(i, " ".join(rng.choices(letters, k=rng.randint(1, 18)))) for i in range(4)]
            items = list({text: (i, text) for i, text in reversed(items)}.values())
            text = rng.choices(letters, k=rng.randint(0, 30))
            for _, item in items:
                if rng.random() < 0.7:  # planted with a word changed
                    own = item.split()
                    own[rng.randrange(len(own))] = "zz"
                    text[rng.randint(0, len(text)):0] = own
            text = " ".join(text)
            got, want = passages(text, index(items)), searched(text, items)
            # seeds need four known words in a row, or five with one changed: windows of twelve always have them
            sure = {i for i, item in items if len(item.split()) >= WINDOW or len(item.split()) < 8}
            assert [p for p in got if p[0] in sure] == [p for p in want if p[0] in sure] and {p[0] for p in got} <= {p[0] for p in want}


def test_frequent_phrases_take_bounded_work():
    # made up: 2,000 questions that begin alike, and a long text that repeats the beginning
    rng = random.Random(1)
    items = [(i, "which of the following " + " ".join(f"w{rng.randint(0, 5000)}" for _ in range(20))) for i in range(2000)]
    text = "which of the following " * 2000 + items[7][1]
    seeds, start = index(items), time.process_time()
    assert passages(text, seeds)[0][0] == 7 and time.process_time() - start < 30


def test_items_without_an_id_and_short_ones(spark):
    # made up: a question without a number, and short ones with a word changed
    question = "how many boys fish from the old stone bridge at dusk in summer"
    docs = spark.createDataFrame([(1, f"Well, {question}?"), (2, "one two three for five"), (3, None)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(None, question), (5, "one two three four five"), (6, None)], "item_id long, text string")
    found = {r.doc_id: [tuple(p) for p in r.found] for r in benchmark_passages(docs, benchmark).collect()}
    assert found == {1: [(None, 1, 14, 13)], 2: [], 3: []}
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert {r.doc_id for r in benchmark_passages(docs, benchmark.limit(0)).collect() if r.found} == set()
