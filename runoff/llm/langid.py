"""Language identification with interpolated Kneser-Ney character models.

A model per language is counted over every training document.  Text is read as words of
letters, each padded with spaces, so a word's log-probability does not depend on its
neighbours and is computed once per distinct word and worker.  The models of all languages
lie side by side in sorted arrays of n-gram hashes.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.tables import Shared, documents, record_batches, saved

ORDER = 4
UNKNOWN = "und"
#: Share of a language's own documents whose cross-entropy lies within the limit.
CALIBRATION_SHARE = 0.999
#: One part in so many of a language's documents is the largest error of that share.
CALIBRATION_ACCURACY = 100_000
#: The score is the posterior of the best language after this many characters.
SCORE_CHARS = 40
CACHED_WORDS = 1 << 19


def characters(*categories: str) -> str:
    """All characters whose general category starts with one of ``categories``, as ranges of a regular expression."""
    inside = [unicodedata.category(chr(c))[0] in categories for c in range(sys.maxunicode + 1)]
    edges = np.flatnonzero(np.diff([False, *inside, False])).tolist()
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


#: A letter and the letters and vowel signs or other marks that follow it.
LETTERS = re.compile(f"[{characters('L')}][{characters('L', 'M')}]*")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the key's text falls into ``fold`` of ``folds``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold


def count_ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``lang, gram, n``: how often each padded character n-gram occurs per language.

    Rows with a NULL ``lang`` or ``text`` add nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words[lang].update(LETTERS.findall(text.lower()))
                if len(words[lang]) > CACHED_WORDS:
                    yield from grams(lang, words.pop(lang))
        for lang, counts in words.items():
            yield from grams(lang, counts)

    def grams(lang: str, counts: Counter) -> Iterator[pa.RecordBatch]:
        found: dict[str, int] = defaultdict(int)
        for word, n in counts.items():
            padded = " " * (order - 1) + word + " "
            for i in range(len(padded) - order + 1):
                found[padded[i : i + order]] += n
        return record_batches(lang=[lang] * len(found), gram=list(found), n=list(found.values()))

    rows = docs.select("lang", "text").where("lang is not null and text is not null")
    return rows.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Kneser-Ney models of several languages over shared sorted hash arrays.

    Per order ``k``: ``grams[k]`` with ``seen[k]`` (discounted probability of the n-gram's
    last character, one column per language), and ``contexts[k]`` with ``backoff[k]``
    (weight of the next lower order; 1 where the language never saw the context).
    """

    langs: list[str]
    floor: float
    grams: list[np.ndarray]
    seen: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]

    def log2(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word the log2-probability in each language, and the number of characters."""
        order = len(self.grams)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer("".join(" " * (order - 1) + w + " " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(lengths + order - 1) - lengths
        at = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        p = np.full((len(at), len(self.langs)), self.floor)
        for k in range(order):
            p *= _lookup(self.contexts[k], self.backoff[k], _hash(codes, at - 1, k), 1.0)
            p += _lookup(self.grams[k], self.seen[k], _hash(codes, at, k + 1), 0.0)
        return np.add.reduceat(np.log2(p), np.r_[0, np.cumsum(lengths)[:-1]], axis=0), lengths


def _hash(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` characters that end at each position."""
    out = np.full(len(at), size, np.uint64)
    for back in range(size):
        out = (out ^ codes[at - back]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[i] == wanted)[:, None], values[i], missing)


def _hash_text(texts: pd.Series, size: int) -> np.ndarray:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return _hash(codes, np.arange(1, len(texts) + 1) * size - 1, size)


def _hashed_table(rows: DataFrame, size: int, langs: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the texts of ``lang, text, v``, each of ``size`` characters, and ``v`` in one column per language."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(_hash_text(texts, size).view(np.int64))

    found = rows.select("lang", (hashed("text") if size else F.lit(0).cast("long")).alias("h"), "v").toArrow()
    keys, at = np.unique(found["h"].to_numpy().view(np.uint64), return_inverse=True)
    values = np.full((len(keys), langs), missing)
    values[at, found["lang"].to_numpy()] = found["v"].to_numpy()
    return keys, values


def fit(counts: DataFrame, order: int = ORDER) -> Model | None:
    """The models from all n-gram counts ``lang, gram, n``; None if there are none."""
    langs = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not langs:
        return None
    model = Model(langs, 1.0, [], [], [], [])
    number = F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int") - 1
    now = counts.select(number.alias("lang"), "gram", F.col("n").alias("c"))
    for k in range(order, 0, -1):
        rare = now.groupBy("lang").agg(F.count_if(F.col("c") == 1).alias("ones"), F.count_if(F.col("c") == 2).alias("twos")).orderBy("lang").collect()
        discounts = [r["ones"] / (r["ones"] + 2 * r["twos"]) if r["ones"] and r["twos"] else 0.5 for r in rare]
        d = F.element_at(F.array(*map(F.lit, discounts)), F.col("lang") + 1)
        now = now.withColumn("context", F.substring("gram", 1, k - 1))
        per = now.groupBy("lang", "context").agg(F.sum("c").alias("total"), F.count("*").alias("size"))
        seen = now.join(per, ["lang", "context"]).select("lang", F.col("gram").alias("text"), ((F.col("c") - d) / F.col("total")).alias("v"))
        left = per.select("lang", F.col("context").alias("text"), (d * F.col("size") / F.col("total")).alias("v"))
        for rows, size, missing, keys, columns in ((seen, k, 0.0, model.grams, model.seen), (left, k - 1, 1.0, model.contexts, model.backoff)):
            own, values = _hashed_table(rows, size, len(langs), missing)
            keys.insert(0, own)
            columns.insert(0, values)
        if k > 1:
            # A lower order counts in how many different contexts an n-gram follows a character.
            now = saved(now.groupBy("lang", F.substring("gram", 2, k - 1).alias("gram")).agg(F.count("*").alias("c")), "character-ngrams")
    model.floor = 1 / (len(model.grams[0]) + 1)
    return model


def train(docs: DataFrame, order: int = ORDER) -> Model | None:
    """Models of every language in ``docs``; None if no row has both a text with letters and a language.

    They hold every n-gram of the documents, so they grow with the corpus.
    """
    return fit(saved(count_ngrams(docs, order), "character-ngrams"), order)


def cross_entropy(texts: DataFrame, model: Model, column: str = "text") -> DataFrame:
    """``texts`` with ``bits``: per language, bits per character of the whole text; NULL without letters."""
    shared = Shared(texts.sparkSession, model)

    class Ids(dict):
        def __missing__(self, word: str) -> int:
            self[word] = len(self)
            return len(self) - 1

    @F.pandas_udf("array<double>")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        ids, scores, lengths = Ids(), np.empty((0, len(known.langs))), np.empty(0, np.int64)
        for series in batches:
            out = []
            for i in range(0, len(series), 512):
                if len(ids) > CACHED_WORDS:
                    ids, scores, lengths = Ids(), scores[:0], lengths[:0]
                found = [np.fromiter(map(ids.__getitem__, LETTERS.findall((t or "").lower())), np.int64) for t in series.iloc[i : i + 512]]
                if len(ids) > len(lengths):
                    more, sizes = known.log2(list(islice(ids, len(lengths), None)))
                    scores, lengths = np.concatenate([scores, more]), np.concatenate([lengths, sizes])
                out += [-total(scores, at) / lengths[at].sum() if len(at) else None for at in found]
            yield pd.Series(out, dtype=object)

    def total(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
        return sum(scores[at[i : i + CACHED_WORDS]].sum(axis=0) for i in range(0, len(at), CACHED_WORDS))

    return texts.withColumn("bits", bits(column))


def rejection_limits(measured: DataFrame, model: Model) -> dict[str, float]:
    """Per language the bits per character that CALIBRATION_SHARE of its own documents stay within.

    ``measured`` has the ``lang`` and ``bits`` of all documents that the limits are set on.
    """
    own = F.element_at("bits", F.array_position(F.array(*map(F.lit, model.langs)), F.col("lang")).cast("int"))
    known = measured.where("bits is not null").where(F.col("lang").isin(model.langs))
    limits = known.groupBy("lang").agg(F.percentile_approx(own, CALIBRATION_SHARE, CALIBRATION_ACCURACY))
    return {lang: limit for lang, limit in limits.collect()}


def identify(docs: DataFrame, model: Model | None, limits: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred, score, accepted``, see ``judge``."""
    return judge(cross_entropy(docs, model) if model else docs, model, limits)


def judge(measured: DataFrame, model: Model | None, limits: dict[str, float] | None = None) -> DataFrame:
    """``measured`` with ``lang_pred, score, accepted`` instead of ``bits``.

    ``lang_pred`` is the language with the fewest bits per character (the first by name of
    several), ``und`` where the text is NULL or has no letter or no model exists.  ``score``
    is that language's posterior over SCORE_CHARS characters at the measured rates, 0 for
    ``und``.  ``accepted`` is false for ``und`` and where the text needs more bits than the
    language's own documents do, as text of an unknown language or junk does.
    """
    if model is None:
        return measured.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    best = F.array_min("bits")
    langs = F.array(*map(F.lit, model.langs))
    others = F.aggregate("bits", F.lit(0.0), lambda total, b: total + F.pow(F.lit(2.0), (best - b) * SCORE_CHARS))
    limit = F.element_at(F.array(*[F.lit(float((limits or {}).get(x, np.inf))) for x in model.langs]), F.col("_at"))
    return (
        measured.withColumn("_at", F.array_position("bits", best).cast("int"))
        .withColumns({
            "lang_pred": F.when(best.isNotNull(), F.element_at(langs, F.col("_at"))).otherwise(UNKNOWN),
            "score": F.coalesce(1 / others, F.lit(0.0)),
            "accepted": F.coalesce(best <= limit, F.lit(False)),
        })
        .drop("bits", "_at")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from three quarters of them.

    ``held_out`` marks the quarter that no model has seen.  Every text is measured once, for
    the rejection limits and the prediction.
    """
    return predicted_languages(documents(spark, tables_dir))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, accepted`` for every row of ``docs``."""
    docs = docs.select("doc_id", "text", "lang", in_fold(F.col("doc_id"), 4, 2).alias("held_out"))
    model, limits = train(docs.where("not held_out")), None
    if model:
        docs = saved(cross_entropy(docs, model).drop("text"), "language-bits")
        limits = rejection_limits(docs.where("not held_out"), model)
    return judge(docs, model, limits).select("doc_id", "held_out", "lang_pred", "score", "accepted")
