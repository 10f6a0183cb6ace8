"""Finding benchmark passages in documents, also where single words were changed.

Spaced seeds are the words at fixed places of a short stretch; the words
between them may differ.  The seeds of all benchmark texts are hashed and
sorted once, each document looks its own seeds up in them, and around every
hit the two texts are compared word by word.

A passage counts as found if, of some ``WINDOW`` consecutive words of the benchmark
text (of all its words, if it has fewer), at least 80% stand in the document
in the same places.  Two changed words in twelve always leave a seed intact,
so the seeds miss no such passage.  Texts of fewer than ``SHORTEST`` words are
found only word for word: their one seed is the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import read

MASKS = ("1111", "11011")
WINDOW = 12
SHORTEST = 8  # in benchmark texts with fewer words, one changed word makes another text, unless the caller says otherwise
SLICE = 2_000_000  # hits of seeds, or words to compare, that a task holds at once
BLOCK_CHARS = 20_000_000  # of benchmark text that one pass over the documents looks for

# Scripts without spaces between words (Han, kana, Thai, Lao, Burmese, Khmer): each character counts as a word.
UNSPACED = (r"\u3005-\u3007\u3041-\u3096\u309D-\u309F\u30A1-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
            r"\U00020000-\U0003FFFF\u0E01-\u0E3A\u0E40-\u0E4E\u0E50-\u0E59\u0E81-\u0EDF\u1000-\u1049\u1050-\u109F\u1780-\u17D3\u17E0-\u17E9")
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
FOUND = "item_id long, start_word long, end_word long, n_matched long"


@dataclass
class Seeds:
    """Benchmark texts as word numbers (from 1), and their sorted seeds."""

    vocabulary: dict[str, int]
    item_ids: list[int]
    words: np.ndarray
    first: np.ndarray  # of each text in ``words``
    lengths: np.ndarray
    shortest: int
    masks: list[str]
    keys: list[np.ndarray]  # per mask, sorted
    places: list[np.ndarray]  # in ``words``


def _keys(words: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds all of whose words are known."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    cared = [i for i, c in enumerate(mask) if c == "1"]
    at = np.flatnonzero(np.logical_and.reduce([words[i:n + i] != 0 for i in cared]))
    key = np.zeros(len(at), np.uint64)
    for i in cared:
        key = (key ^ words[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key, at


def index(items: list[tuple[int | None, str]], shortest: int = SHORTEST) -> Seeds:
    """Seeds of benchmark texts (item_id, text); equal texts keep the smallest id.

    In texts of fewer than ``shortest`` words no word may be changed.
    """
    by_text: dict[tuple[str, ...], int | None] = {}
    for item_id, text in sorted(items, key=lambda item: (item[0] is None, item)):
        tokens = tuple(WORD.findall(text.lower()))
        if tokens:
            by_text.setdefault(tokens, item_id)
    vocabulary: dict[str, int] = {}
    numbers, first = [0], []
    for tokens in by_text:
        first.append(len(numbers))
        numbers += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in tokens] + [0]  # no seed spans two texts
    words, keys, places = np.array(numbers, np.int64), [], []
    lengths = np.array([len(tokens) for tokens in by_text], np.int64)
    masks = [*MASKS, *("1" * n for n in sorted({*lengths[lengths < shortest].tolist()}))]
    for i, mask in enumerate(masks):
        key, at = _keys(words, mask)
        # a seed may skip the gap between two texts: both ends must lie in one
        same = np.searchsorted(first, at, "right") == np.searchsorted(first, at + len(mask) - 1, "right")
        own = lengths[np.searchsorted(first, at, "right") - 1]
        same &= own >= shortest if i < len(MASKS) else own == len(mask)
        order = np.argsort(key[same], kind="stable")
        keys.append(key[same][order])
        places.append(at[same][order])
    return Seeds(vocabulary, list(by_text.values()), words, np.array(first, np.int64), lengths, shortest, masks, keys, places)


def _slices(sizes: np.ndarray) -> list[slice]:
    """Neighbouring entries whose ``sizes`` add up to about ``SLICE``, or a single larger one."""
    ends = np.cumsum(sizes)
    if ends[-1] <= SLICE:
        return [slice(None)]
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1), len(sizes)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _hits(words: np.ndarray, seeds: Seeds) -> Iterator[np.ndarray]:
    """Which benchmark texts may lie where in a text, as item << 32 | shift + 2^31, in slices of bounded size."""
    for i, (mask, keys, places) in enumerate(zip(seeds.masks, seeds.keys, seeds.places)):
        key, at = _keys(words, mask)
        low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
        hit = np.flatnonzero(high > low)
        if not len(hit):
            continue
        at, low, n = at[hit], low[hit], (high - low)[hit]
        # neighbouring seeds hit the same place, so slices follow the text
        for part in _slices(n):
            rank = np.arange(n[part].sum()) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
            place = places[np.repeat(low[part], n[part]) + rank]
            item = np.searchsorted(seeds.first, place, "right") - 1
            found = np.unique(item << 32 | np.repeat(at[part], n[part]) - (place - seeds.first[item]) + 2**31)
            # all places of a short text are alike, and the first stands for them
            yield found if i < len(MASKS) else found[np.unique(found >> 32, return_index=True)[1]]


def _compared(words: np.ndarray, seeds: Seeds, item: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Rows (item, first word, word behind the last, matching words) of the places where a benchmark text does stand."""
    size = seeds.lengths[item]
    begin = np.cumsum(size) - size
    own = np.arange(size.sum()) - np.repeat(begin, size)
    there = own + np.repeat(shift, size)
    inside = (there >= 0) & (there < len(words))
    same = inside & (words[np.where(inside, there, 0)] == seeds.words[np.repeat(seeds.first[item], size) + own])
    total, width = np.append(0, np.cumsum(same)), np.minimum(WINDOW, size)
    # how many words match in the window that begins at each word, where one does
    start = np.flatnonzero(own <= np.repeat(size - width, size))
    pair = np.repeat(np.arange(len(size)), size)[start]
    needed = np.where(width >= seeds.shortest, 4, 5)[pair]
    good = 5 * (total[start + width[pair]] - total[start]) >= needed * width[pair]
    start, pair = start[good], pair[good]
    found, first = np.unique(pair, return_index=True)
    last = np.append(first, len(pair))[1:] - 1
    a, b = start[first], start[last] + width[found]
    at = shift[found] - begin[found]
    return np.stack([item[found], np.maximum(0, a + at), np.minimum(len(words), b + at), total[b] - total[a]], 1)


def passages(text: str | None, seeds: Seeds) -> list[tuple[int | None, int, int, int]]:
    """(item_id, first word, word behind the last, matching words) of the best place of each benchmark text found.

    Of equally good places the first counts.  A benchmark text found whole is not sought further.
    """
    tokens = WORD.findall((text or "").lower())
    words = np.fromiter(map(seeds.vocabulary.get, tokens, repeat(0)), np.int64, len(tokens))
    best: dict[int | None, tuple[int, int, int]] = {}
    whole = np.zeros(len(seeds.lengths), bool)
    for hits in _hits(words, seeds):
        item, shift = hits >> 32, (hits & 0xFFFFFFFF) - 2**31
        sought = ~whole[item]
        item, shift = item[sought], shift[sought]
        for part in _slices(seeds.lengths[item]) if len(item) else ():
            found = _compared(words, seeds, item[part], shift[part])
            if not len(found):
                continue
            # the best place of each text, so that Python sees one row for each
            found = found[np.lexsort((found[:, 1], -found[:, 3], found[:, 0]))]
            for i, start, end, matched in found[np.unique(found[:, 0], return_index=True)[1]].tolist():
                whole[i] |= matched == seeds.lengths[i]
                item_id, place = seeds.item_ids[i], (-matched, start, end)
                best[item_id] = min(best.get(item_id, place), place)
    return sorted([(i, start, end, -less) for i, (less, start, end) in best.items()], key=lambda p: (p[0] is None, p))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Each row of ``docs`` (text and any other columns) with ``found``, an array of its benchmark passages (a column of
    this name is replaced).

    An entry has the item's id, the first word, the one behind the last, and how many words match.  Words are
    runs of letters and digits, or single characters in scripts without spaces, compared in lower case.  Null and empty texts on either side match nothing, and benchmark texts without an id
    count as one.  In those of fewer than ``shortest`` words no word may be changed.
    The benchmark (item_id, text) is searched in blocks of bounded size, one pass over ``docs`` for each.
    """
    usable = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    blocks = 1 + (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    out = docs.withColumn("found", F.array().cast(f"array<struct<{FOUND.replace(' long', ':long')}>>"))
    for block in range(blocks):
        own = usable.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        seeds = docs.sparkSession.sparkContext.broadcast(index([tuple(r) for r in own.collect()], shortest))

        @F.udf(f"array<struct<{FOUND.replace(' long', ':long')}>>", useArrow=True)
        def search(text, seeds=seeds):
            return passages(text, seeds.value)

        out = out.withColumn("found", F.concat("found", search("text")))
    return out


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """One row for each document and benchmark text of which it holds a passage."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read(spark, base, "benchmark"))
    return found.select("doc_id", F.inline("found"))
