"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of its letters up to ``ORDER`` in a row.  The
models share sorted arrays of hashed letter sequences, with one column of log
probabilities per language.  A text gets the language whose model needs the
fewest bits per letter; how far it leads the second gives the score, and what
documents kept out of training need at most tells which texts to reject.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import read

ORDER = 4
SAMPLE_CHARS = 1_500_000  # of training text per language, about; counted in whole documents
DISCOUNT = 0.75
ALPHABET = 2000  # letters that an unseen one is spread over
SLICE = 1_000_000  # characters scored at once
PRIME = 0x100000001B3
MIX = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


@functools.cache
def _plain() -> np.ndarray:
    """Each code point, or a space where it is no letter."""
    return np.array([p if chr(p).isalpha() else 32 for p in range(0x110000)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def letters(text: str) -> np.ndarray:
    """Code points of the text in lower case, with one space for each run of anything but letters."""
    plain = _plain()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    kept = plain[(plain != 32) | np.append(plain[1:] != 32, True)] if len(plain) else plain
    return np.append(np.uint64(32), kept.astype(np.uint64))


def grams(points: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ``ORDER`` letters that end at each place; the first places hold shorter ones."""
    found, total = [], np.zeros(len(points), np.uint64)
    for k in range(ORDER):
        total[k:] += points[:len(points) - k] * np.uint64(pow(PRIME, k, 1 << 64))
        found.append((total + np.uint64(k + 1)) * MIX)
    return found


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of hashes in a sorted array, -1 for those it does not have."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class Models:
    """Per length of a sequence: sorted hashes, log probabilities and log back-off weights by language."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    backoff: list[np.ndarray]
    slope: float = 1.0
    most_bits: np.ndarray | None = None

    def _logs(self, hashes: list[np.ndarray], places: np.ndarray, k: int) -> np.ndarray:
        """Log probabilities of the letters at ``places``, from sequences of up to ``k`` + 1 letters."""
        at = _find(self.keys[k], hashes[k][places])
        log, missing = self.logs[k][at], np.flatnonzero(at < 0)
        if len(missing) and k == 0:
            log[missing] = self.backoff[0][0] - np.log(ALPHABET)
        elif len(missing):
            context = _find(self.keys[k - 1], hashes[k - 1][places[missing] - 1])
            log[missing] = self._logs(hashes, places[missing], k - 1) + np.where((context >= 0)[:, None], self.backoff[k][context], 0)
        return log

    def cost(self, text: str) -> np.ndarray:
        """Nats per letter under each language's model."""
        total, n = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), SLICE):
            points = letters(text[start:start + SLICE])
            total -= self._logs(grams(points), np.arange(1, len(points)), ORDER - 1).sum(axis=0)
            n += len(points) - 1
        return total / max(n, 1)


def fit(texts: dict[str, list[str]]) -> Models:
    """Models of the languages' texts."""
    names = sorted(texts)
    seen = []  # per language and length: hash, last place, count
    for name in names:
        hashes = grams(np.concatenate([letters(t) for t in texts[name]]))
        own, previous = [], None
        for k in reversed(range(ORDER)):
            # below the longest, a sequence counts once for each letter that stands before it
            places = np.arange(ORDER, len(hashes[k])) if previous is None else previous
            key, first, count = np.unique(hashes[k][places], return_index=True, return_counts=True)
            previous = places[first]
            own.insert(0, (key, hashes[k - 1][previous - 1], hashes[k - 1][previous], count))
        seen.append(own)
    keys, logs, backoff = [], [], []
    for k in range(ORDER):
        union, index = np.unique(np.concatenate([own[k][0] for own in seen]), return_index=True)
        suffix = np.concatenate([own[k][2] for own in seen])[index]
        context = np.concatenate([own[k][1] for own in seen])[index]
        lower = np.full((len(union), len(names)), 1 / ALPHABET) if k == 0 else np.exp(logs[k - 1][_find(keys[k - 1], suffix)])
        weights = np.ones((1 if k == 0 else len(keys[k - 1]), len(names)))
        at_context = np.zeros(len(union), np.int64) if k == 0 else _find(keys[k - 1], context)
        p = np.zeros((len(union), len(names)))
        for i, own in enumerate(seen):
            key, _, _, count = own[k]
            at = np.searchsorted(union, key)
            groups = at_context[at]
            total, kinds = np.bincount(groups, count, len(weights)), np.bincount(groups, minlength=len(weights))
            weights[total > 0, i] = DISCOUNT * kinds[total > 0] / total[total > 0]
            p[at, i] = (count - DISCOUNT) / total[groups]
        keys.append(union)
        backoff.append(np.log(weights))
        logs.append(np.log(p + weights[at_context] * lower))
    return Models(names, keys, logs, backoff)


def calibrate(models: Models, texts: dict[str, list[str]]) -> Models:
    """Set the slope of the score and the limits of rejection from texts that the models have not seen."""
    leads, most = [], np.full(len(models.languages), np.inf)
    for i, name in enumerate(models.languages):
        costs = np.array([models.cost(t) for t in texts.get(name, []) if has_letter(t)]).reshape(-1, len(models.languages))
        if len(costs) and len(models.languages) > 1:
            leads += list(np.delete(costs, i, axis=1).min(axis=1) - costs[:, i])
        if len(costs):
            most[i] = 1.1 * np.quantile(costs[:, i], 0.999)
    # a lead that all but one text in twenty reach means a probability of 95%
    low = np.quantile(leads, 0.05) if leads else 1.0
    models.slope, models.most_bits = float(np.log(19) / max(low, 0.01)), most
    return models


def train(labelled: DataFrame) -> Models | None:
    """Models from a sample of ``labelled`` (doc_id, text, lang) of bounded size; null without any text."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_CHARS))
    sizes = {r[0]: r[1] for r in usable.groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_CHARS / n))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    fitted: dict[str, list[str]] = {}
    aside: dict[str, list[str]] = {}
    for i, row in enumerate(usable.filter(place < share[F.col("lang")]).select("lang", "text").collect()):
        if has_letter(row["text"]):
            part = aside if i % 10 == 9 and row["lang"] in fitted else fitted
            part.setdefault(row["lang"], []).append(row["text"])
    return calibrate(fit(fitted), aside) if fitted else None


def held_out(doc_id: Column) -> Column:
    """Every third document, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame, models: Models | None, text: str = "text") -> DataFrame:
    """Each row of ``docs`` with ``language``: its name, a score from 0 to 1, and whether it is accepted.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted, as are all without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("name string, score double, accepted boolean")
    def best(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, []
        for t in texts:
            if own is None or not has_letter(t):
                rows.append((UNKNOWN, 0.0, False))
                continue
            cost = own.cost(t)
            first = int(cost.argmin())
            lead = np.delete(cost, first).min() - cost[first] if len(cost) > 1 else np.inf
            score = float(1 / (1 + np.exp(-own.slope * lead)))
            rows.append((own.languages[first], score, bool(cost[first] <= own.most_bits[first])))
        return pd.DataFrame(rows, columns=["name", "score", "accepted"])

    return docs.withColumn("language", best(text))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by models of the documents that are not held out."""
    docs = read(spark, base, "documents")
    models = train(docs.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))
