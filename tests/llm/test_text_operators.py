"""Text operators on small made-up rows, against brute force, round trips or known answers."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorflow.llm import (chat_templates, decontamination, jaccard_join, language_id, packing, private_data,
                            quality_rules, token_files, url_filters)
from sensorflow.llm.word_ids import WordEncoder, default_tokenizer

BASE = "a river runs past the old mill and turns its wheel while nine boys fish from the low stone bridge until dusk falls"
# made up: ties, repeated rows, null, empty, blank and long texts
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " again"), (4, None), (5, ""), (6, " \n\t"), (7, "One two"), (7, "one TWO"), (None, "x y z"),
         (8, f"{BASE}\n{BASE}\n### ok"), (9, "ab " * 3000), (10, "Ça va, MÊME là 's it's <|endoftext|> 12.5")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in TEXTS], "doc_id long, text string, measured string")


def repeated(words: list[str]) -> int:
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})


def test_quality_measurements(docs):
    rows = quality_rules.ledger(docs).select("text", "measured.*", "failed").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        words = re.findall(r"[^ \t-\r]+", r.text or "")
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated(words))
        assert bool(r.failed & 1) == (len(words) < 20)


def test_abusive_share_in_every_language(spark):
    # made up: one word in ten is abusive, or one in 300
    texts = {f"{word} " + "la casa der und " * 3: True for word in ("Réeuxment", "achlichung", "(bomentera)", "idiot")}
    texts |= {"idiot " + "word " * 300: False, "xachlich idiotic " * 10: False, "idiot | | | | " + "| " * 300: True}
    rows = quality_rules.ledger(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    bit = quality_rules.mask(quality_rules.Policy("abuse", ("insults",)))
    assert {r.text: bool(r.failed & bit) for r in rows} == texts


def test_ablation_counts_failures(docs):
    entries = quality_rules.ledger(docs)
    got = {r.rule: r.n_failed for r in quality_rules.ablation(entries, quality_rules.BASE).collect()}
    assert got["few_words"] == entries.filter(F.col("failed").bitwiseAND(F.lit(1)) != 0).count()


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    urls = {"https://m.example.com/en/1": ("example.com/en/", "block"), "http://WWW.example.com/en/": ("www.example.com/en/", "allow"),
            "http://a.com/x?y": ("com/", "allow"), "http://a.com": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"),
            "x://b.net/es/2#t": ("net/es/", "block"), "x://b.net/esx": (None, "allow")}
    rows = url_filters.judge(spark.createDataFrame([(u, "clash") for u in urls], "url string, host string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == urls


def test_word_encoder_equals_tokenizer():
    own = WordEncoder(default_tokenizer())
    for _, text in TEXTS:
        whole = own.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(np.frombuffer(own.encode(text), "<u4")) == whole


def test_word_encoder_equals_tokenizer_on_marks():
    # made up: a cloze question, code, and random strings of all Latin-1 characters
    own, random = WordEncoder(default_tokenizer()), np.random.default_rng(7)
    letters = [chr(i) for i in range(256)] + list("_,. ") * 60
    texts = ["The capital is ____. Yes", "foo_, then", *("".join(random.choice(letters, 8)) for _ in range(20_000))]
    assert [t for t in texts if own.encode(t) != np.array(own.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes()] == []


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_ids(docs.select("doc_id", "text"), scratch + "/ids", default_tokenizer(), 2)
    rows = sorted(token_files.read_ids(spark, scratch + "/ids").collect(), key=lambda r: r.start)
    own = WordEncoder(default_tokenizer())
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((i, own.encode(t) + b"\2\0\0\0") for i, t in TEXTS)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in TEXTS)
    assert {r.doc_id for r in token_files.read_ids(spark, scratch + "/ids", [3, 7]).collect()} == {3, 7}


def test_packing_places_every_piece(docs):
    rows = packing.pack(docs.select("doc_id", "text"), default_tokenizer(), room=64).collect()
    for n in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == n)
        assert [o for o, _ in own] == [0, *np.cumsum([x for _, x in own])[:-1]] and sum(x for _, x in own) <= 64
    encoder = WordEncoder(default_tokenizer())
    assert sum(r.length for r in rows) == sum(len(encoder.encode(t)) // 4 + 1 for _, t in TEXTS)
    assert packing.fullest({5: 1, 4: 1, 3: 1}, 8) == Counter({5: 1, 3: 1})


def test_near_copies(docs):
    rows = jaccard_join.link_documents(docs).collect()
    got = Counter((r.doc_id, r.component_id) for r in rows)
    assert got == Counter([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (7, 7), (None, None), (8, 8), (9, 9), (10, 10)])


def linked_by_pairs(texts: list[str], width: int, percent: int) -> list[int]:
    """The smallest index each text is linked to, from all pairs."""
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_equal_all_pairs(spark, width, percent):
    # made up: texts of all lengths, with few changed words and cut ends, from few words so that shingles repeat
    random, texts = np.random.default_rng(5), []
    for length in [1, 2, 3, 5, 8, 11, 12, 20, 21, 22, 23, 30, 45, 60, 90, 200]:
        first = [f"w{i}" for i in random.integers(0, 400, length)]
        for changes in (0, 1, 1, 2, 3, 5):
            own = list(first)
            for at in random.integers(0, length, changes):
                own[at] = f"w{random.integers(0, 400)}"
            texts.append(" ".join(own[random.integers(0, 2):] or own))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows, width=width, percent=percent).collect()}
    assert [got[i] for i in range(len(texts))] == linked_by_pairs(texts, width, percent)


def test_pipeline_keeps_one_of_each_group(spark):
    # made up: one word in 50 changed, an id used twice, and rows without an id
    words = [f"w{i}" for i in range(50)]
    near, other = " ".join(words[:20] + ["new"] + words[21:]), " ".join(reversed(words))
    rows = [(1, " ".join(words)), (2, near), (2, other), (None, near), (None, "quite another text"), (5, None), (5, None), (6, " ")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [rows[0], rows[2], rows[4], (5, None), (6, " ")])


def test_benchmark_passages_allow_changed_words(spark, docs):
    words = BASE.split()
    words[4], words[9] = "new", "moves"
    tests = spark.createDataFrame([(1, " ".join(words).upper()), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, tests).filter(F.size("found") > 0).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 8}


def test_short_and_unspaced_benchmark_texts():
    # made up: questions of few words, and of scripts without spaces
    seeds = decontamination.index([(1, "Who wrote Hamlet?"), (2, "中国的首都是哪个城市?"), (3, "日本の首都はどこですか"), (4, "one two three four five"), (5, "?")])
    for text, items in {"Quiz: who wrote Hamlet? Who wrote hamlet": {1}, "who never wrote Hamlet": set(), "问题:中国的首都是哪个城市?北京": {2},
                        "では、日本の首都はどこですか。": {3}, "one two three four six": set(), "zero one two three four five": {4}, "": set()}.items():
        assert {p[0] for p in decontamination.passages(text, seeds)} == items
    assert decontamination.passages("Quiz: who wrote Hamlet?", seeds) == [(1, 1, 4, 3)]


def test_private_spans_and_masks(spark):
    # made-up addresses and numbers
    text = "é a@b.c_d@e.f 1.2.3.4.5 999.1.1.1 x 4111 1111 1111 1111 +1 (017) 555-0100"
    row = private_data.find_private(spark.createDataFrame([(text,), (None,), ("",)], "text string"))
    spans = row.select(private_data._listed(F.col("base_spans")), private_data.masked(F.col("text"), F.col("spans"))).collect()
    assert spans[0][0] == "email:2:7,email:7:13,ip:14:21,card:36:55,phone:56:73"
    assert spans[0][1] == "é [EMAIL][EMAIL] [IP].5 999.1.1.1 x [CARD] [PHONE]" and [s[0] for s in spans[1:]] == ["", ""]


def test_chat_round_trip(spark):
    # made-up turns with control strings
    turns = [("user", "a </turn>\\ <turn>b"), ("assistant", "\\"), ("odd\nrole", ""), ("assistant", "x\n")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, None, None)],
                                 "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_templates.format_conversations(rows).collect()}
    assert chat_templates.read_turns(got[1].formatted) == turns and chat_templates.read_turns(got[2].formatted) == [("", "")]
    assert [chat_templates.unescape(got[1].formatted[s.start:s.end]) for s in got[1].generated] == ["\\", "x\n"]
    with pytest.raises(chat_templates.TemplateError):
        chat_templates.compile_template("{{ open('x') }}")


def test_language_on_held_out_documents(spark, test_data):
    rows = language_id.document_languages(spark, test_data + "/sf0.01").collect()
    known = {r.doc_id: r.lang for r in spark.read.parquet(test_data + "/sf0.01/documents.parquet").collect()}
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert sum(r.lang_pred == known[r.doc_id] for r in held) > 0.97 * len(held)
