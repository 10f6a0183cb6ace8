"""Byte-level token ids, their packing in windows, and the alignment of two tokenizers, against plain step-by-step versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorflow.llm.byte_ids import ByteEncoder
from sensorflow.llm.token_alignment import Aligner, align_documents
from sensorflow.llm.window_packing import pack_windows, plan
from sensorflow.llm.word_ids import byte_letters

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
END = "<|endoftext|>"
# made up: parts that tokenizers treat in ways of their own
PARTS = ["a", "B", "é", " ", "  ", "\n", "\t", "\r", "\x1c", "\xa0", ".", ",", "'s", "1", "½", "_", "中", "\U0001f600", END, "<s>", "<0x41>",
         "▁", "\x00", "foo", "hello ", "Strasse", "ing"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(n)]


@pytest.mark.parametrize("plain", [False, True])
def test_ids_are_those_of_the_tokenizer(plain):
    encoder, tokenizer = ByteEncoder(BYTES, plain), Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = plain
    for text in [*odd_texts(5000), " " * 100_000, "\n \t" * 5000 + "x", "a" * 50_000]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(None)) == len(encoder.encode("")) == 0


def test_windows_fill_as_if_pieces_were_placed_one_by_one():
    rng = random.Random(3)
    for _ in range(300):
        room = rng.choice([1, 2, 7, 16, 33])
        counts = Counter(rng.randint(1, room) for _ in range(rng.randint(0, 60)))
        left = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [i for i, free in enumerate(left) if free >= length]
            if fits:
                left[min(fits, key=lambda i: left[i])] -= length
            else:
                left.append(room - length)
        windows, ranks = defaultdict(int), defaultdict(set)
        rows = sorted(plan(counts, room))
        for (length, first, each, window, _), after in zip(rows, [*rows[1:], (0, 0)]):
            for rank in range(first, after[1] if after[0] == length else counts[length]):
                windows[window + (rank - first) // each] += length
                ranks[length].add(rank)
        assert sorted(windows.values()) == sorted(room - free for free in left)
        assert {length: len(r) for length, r in ranks.items()} == dict(counts)


def test_packed_pieces_give_back_all_documents(spark):
    texts = {1: "A short one.", 2: None, 3: "", 4: f"Two {END} parts", 5: "many words here " * 60, 6: "b " * 32}
    rows = [*texts.items(), (6, texts[6]), (None, "No number.")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, offset int")
    room, tokenizer = 64, Tokenizer.from_file(BYTES)
    pieces = pack_windows(docs, BYTES, end_id=1, room=room).collect()

    want = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in rows)
    own, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
    assert sum(len(ids) for parts in own.values() for _, ids in parts) == sum(len(ids) * n for (_, ids), n in want.items())
    for (doc_id, ids), n in want.items():
        assert sorted(own[doc_id]) == sorted([(s, list(ids[s:s + room])) for s in range(0, len(ids), room)] * n)
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= room
    assert pack_windows(docs.limit(0), BYTES).count() == 0


def aligned_slowly(text: str | None, tokenizer: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> tuple[int, int, int, Counter, str]:
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")
    a_bytes = [bytes([byte_of[c] for c in tokenizer.id_to_token(i)]) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, 0, Counter(), ""
    a_ends, b_ends = ([sum(map(len, own[:i + 1])) for i in range(len(own))] for own in (a_bytes, b_bytes))
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append([[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))])
        start = end
    written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    return len(a), len(b), len(groups), Counter((i, j) for x, y in groups for i in x for j in y), hashlib.sha256(written.encode()).hexdigest()


def test_alignments_equal_a_count_over_all_documents(spark):
    texts = [*odd_texts(60), "Hello Strasse.", "Hello Strasse.", "Hello foo.", None, "", "x " * 500]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    tokenizer, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    slow = [aligned_slowly(t, tokenizer, pieces) for t in texts]
    held = Counter(pair for found in slow for pair in found[3])
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = [(i // 2, n_a, n_b, n_groups, links.total(), sum(n for p, n in links.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in links.items()), digest) for i, (n_a, n_b, n_groups, links, digest) in enumerate(slow)]
    assert sorted(map(tuple, align_documents(docs, BYTES, PIECES).collect())) == sorted(want)
    assert sum(w[1] == 0 for w in want) > 2
    assert align_documents(docs.limit(0), BYTES, PIECES).count() == 0


def test_aligner_keeps_no_text_that_a_tokenizer_changes():
    assert Aligner(BYTES, PIECES).align("under▁score") is None
