"""Benchmark items found in training text, by BM25 over an inverted index of the items.

The index is small and the corpus is the query side: every passage of every document is run
against it.  Impacts are scaled so that an item's own text scores 1, which makes one
threshold fit items of any length.  Block-max WAND (Ding and Suel, 2011) finds all items
above the threshold; whether item and passage really share the question and the answer, or
nearly the whole item, is then checked on word shingles.  One changed word breaks several
shingles, so a short part may instead share its words with a stretch of its own length.

Before that walk a passage must pass a test that NumPy makes for a whole document at once:
an item's most common words give it at most half of the threshold, so its rarer ones, which
few other texts hold, must bring the other half.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.tables import BENCHMARK, Shared, documents, record_batches
from runoff.sources.tables import read_table

#: Least share of an item's own BM25 score that a passage must reach.
THRESHOLD = 0.7
SHINGLE_WORDS = 5
#: Least share of shingles or words, of the question and of the answer each, or of shingles of the whole item, that a passage must hold.
OVERLAP = 0.8
#: Parts of fewer words can fall below OVERLAP by a single changed word, if only shingles count.
SHORT_WORDS = 29
BLOCK = 32
#: Items that one index holds; a larger benchmark takes several passes over the corpus.
INDEX_ITEMS = 50_000
K1, B = 1.2, 0.75
WORDS = re.compile(r"\w+")


def shingles(words: Sequence[str]) -> set[tuple[str, ...]]:
    """Runs of SHINGLE_WORDS words; a shorter text is one run."""
    return set(zip(*(words[i:] for i in range(min(SHINGLE_WORDS, len(words))))))


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item up to its last line or sentence, and those of that last part.

    An item of a single sentence is all question.
    """
    parts = [w for s in re.split(r"\n|(?<=[.?!])\s", text) if (w := WORDS.findall(s.lower()))]
    return [w for p in parts[:-1] or parts for w in p], parts[-1] if len(parts) > 1 else []


def shared_words(part: Sequence[str], words: Sequence[str]) -> float:
    """Largest share of a part's words that a stretch of ``words`` as long as the part holds."""
    missing, held, most = Counter(part), 0, 0
    for i, word in enumerate(words):
        if i >= len(part) and (old := words[i - len(part)]) in missing:
            held -= missing[old] >= 0
            missing[old] += 1
        if word in missing:
            missing[word] -= 1
            held += missing[word] >= 0
        most = max(most, held)
    return most / len(part)


@dataclass
class Postings:
    """Items that hold a term, ascending, with impacts and the largest impact per BLOCK and in all."""

    items: list[int]
    impacts: list[float]
    peaks: list[float]
    peak: float


class Index:
    """An inverted index of benchmark items with scaled BM25 impacts."""

    def __init__(self, items: Sequence[tuple[object, str]], threshold: float = THRESHOLD) -> None:
        self.ids, self.threshold = [i for i, _ in items], threshold
        parts = [question_and_answer(t) for _, t in items]
        self.parts = [tuple((p, shingles(p)) for p in (q, a)) for q, a in parts]
        counts = [Counter(q + a) for q, a in parts]
        self.longest = max((sum(c.values()) for c in counts), default=1)
        mean = sum(sum(c.values()) for c in counts) / max(1, len(counts))
        held = Counter(t for c in counts for t in c)
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        rare: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, c in enumerate(counts):
            scale = K1 * (1 - B + B * sum(c.values()) / mean)
            weight = {t: math.log(1 + (len(items) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1) / (n + scale) for t, n in c.items()}
            total, common = sum(weight.values()), 0.0
            for t in sorted(c, key=held.__getitem__, reverse=True):
                share = weight[t] / total
                lists[t].append((i, share))
                common += share
                if common > threshold / 2:
                    rare[t].append((i, share))
        self.terms = {t: n for n, t in enumerate(lists, 1)}
        # The items for which a term is one of the rarer ones, term after term.
        self.rare_counts = np.array([0, *(len(rare.get(t, ())) for t in lists)])
        self.rare_ends = np.cumsum(self.rare_counts)
        self.rare_items = np.array([i for t in lists for i, _ in rare.get(t, ())], np.int64)
        self.rare_shares = np.array([x for t in lists for _, x in rare.get(t, ())], float)
        self.postings = [Postings([], [], [], 0.0)]
        for pairs in lists.values():
            impacts = [x for _, x in pairs]
            peaks = [max(impacts[k : k + BLOCK]) for k in range(0, len(impacts), BLOCK)]
            self.postings.append(Postings([i for i, _ in pairs], impacts, peaks, max(impacts)))

    def above_threshold(self, terms: Iterator[int]) -> list[tuple[int, float]]:
        """Every item whose score for the distinct ``terms`` reaches the threshold, by block-max WAND."""
        found, lists = [], [[p.items[0], 0, p] for t in terms if (p := self.postings[t]).items]
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for k, (item, _, p) in enumerate(lists):
                bound += p.peak
                if bound >= self.threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while k + 1 < len(lists) and lists[k + 1][0] == pivot:
                k += 1
            block_bound, following = 0.0, lists[k + 1][0] if k + 1 < len(lists) else len(self.ids)
            for cursor in lists[: k + 1]:
                _seek(cursor, pivot)
                _, at, p = cursor
                if at < len(p.items):
                    block_bound += p.peaks[at // BLOCK]
                    last = p.items[min(len(p.items), (at // BLOCK + 1) * BLOCK) - 1]
                    following = min(following, last + 1)
            if block_bound >= self.threshold:
                score = sum(p.impacts[at] for item, at, p in lists[: k + 1] if item == pivot)
                if score >= self.threshold:
                    found.append((pivot, score))
                following = pivot + 1
            for cursor in lists[: k + 1]:
                _seek(cursor, max(following, pivot + 1))
            lists = [x for x in lists if x[1] < len(x[2].items)]
        return found

    def promising(self, ids: np.ndarray) -> list[int]:
        """Numbers of the passages whose rare terms bring some item half of the threshold."""
        at = np.flatnonzero(self.rare_counts[ids])
        last = max(0, -(-len(ids) // self.longest) - 2)
        passage = at // self.longest
        pairs = np.unique(np.concatenate([np.minimum(passage, last), np.maximum(passage - 1, 0)]) * len(self.postings) + np.tile(ids[at], 2))
        passage, term = np.divmod(pairs, len(self.postings))
        counts = self.rare_counts[term]
        each = np.arange(counts.sum()) + np.repeat(self.rare_ends[term] - np.cumsum(counts), counts)
        found, where = np.unique(np.repeat(passage, counts) * len(self.ids) + self.rare_items[each], return_inverse=True)
        reached = np.bincount(where, self.rare_shares[each], len(found)) >= self.threshold / 2 - 1e-9
        return np.unique(found[reached] // len(self.ids)).tolist()

    def search(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Items in a text, each with score and the overlaps of question and answer of its best passage.

        Passages are twice as long as the longest item and start every such length, so any
        copy of an item lies whole in one.  Within a passage, question and answer must stand
        together in a stretch of three times the item's own length.
        """
        words = WORDS.findall(text.lower())
        get, step = self.terms.get, self.longest
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        best: dict[int, tuple[float, float, float]] = {}
        for number in self.promising(ids):
            passage = words[number * step : (number + 2) * step]
            hits = self.above_threshold(set(ids[number * step : (number + 2) * step].tolist()))
            own = shingles_of_all_sizes(passage) if hits else set()
            for item, score in hits:
                if self.overlaps(item, passage, own):
                    for stretch in self.stretches(item, passage):
                        if found := self.overlaps(item, stretch, shingles_of_all_sizes(stretch)):
                            best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *found))
        return best

    def stretches(self, item: int, passage: list[str]) -> Iterator[list[str]]:
        """Stretches of three times the item's length, one of which holds any run of twice that length."""
        length = sum(len(part) for part, _ in self.parts[item])
        for i in range(0, max(1, len(passage) - 2 * length), length):
            yield passage[i : i + 3 * length]

    def overlaps(self, item: int, words: list[str], own: set[tuple[str, ...]]) -> tuple[float, float] | None:
        """The shares of question and answer that these words and shingles hold, if they hold both or nearly the whole item."""
        question, answer = (self.overlap(part, held, words, own) for part, held in self.parts[item])
        return (question, answer) if min(question, answer) >= OVERLAP or self.nearly_whole(item, words, own) else None

    @staticmethod
    def overlap(part: list[str], held: set[tuple[str, ...]], words: list[str], own: set[tuple[str, ...]]) -> float:
        """The share of a question or an answer that a passage of these ``words`` and shingles holds."""
        share = len(held & own) / len(held) if held else 1.0
        return max(share, shared_words(part, words)) if share < OVERLAP and len(part) < SHORT_WORDS else share

    def nearly_whole(self, item: int, words: list[str], own: set[tuple[str, ...]]) -> bool:
        """Whether the item's text, question and answer in one, keeps OVERLAP of its shingles and half of the answer's words."""
        (question, _), (answer, _) = self.parts[item]
        whole = shingles(question + answer)
        return len(whole & own) >= OVERLAP * len(whole) and (not answer or shared_words(answer, words) >= 0.5)


def _seek(cursor: list, item: int) -> None:
    """Move a cursor to its first item from ``item`` on."""
    items, at = cursor[2].items, cursor[1]
    while at < len(items) and items[at] < item:
        at += BLOCK if at + BLOCK < len(items) and items[at + BLOCK] < item else 1
    cursor[:2] = items[at] if at < len(items) else -1, at


def shingles_of_all_sizes(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of one to SHINGLE_WORDS words, as short questions and answers are single shorter runs."""
    return {x for n in range(1, SHINGLE_WORDS + 1) for x in zip(*(words[i:] for i in range(n)))}


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every item found in a row of ``docs``.

    Items with a NULL text or without words are never found, and neither is anything in a NULL text.
    Repeated rows of ``docs`` are reported once each, repeated items too.
    """
    types = {c: df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id"))}
    schema = f"doc_id {types['doc_id']}, item_id {types['item_id']}, score double, question_overlap double, answer_overlap double"
    out = None
    for shared in indexes(benchmark, threshold):

        def find(batches: Iterator[pa.RecordBatch], shared: Shared = shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [
                    (doc_id, index.ids[item], *measures)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for item, measures in index.search(text).items()
                ]
                if rows:
                    doc_id, item_id, score, question, answer = map(list, zip(*rows))
                    yield from record_batches(
                        doc_id=pa.array(doc_id, batch["doc_id"].type), item_id=item_id, score=score, question_overlap=question, answer_overlap=answer
                    )

        found = docs.select("doc_id", "text").where("text is not null").mapInArrow(find, schema)
        out = found if out is None else out.unionByName(found)
    return out


def indexes(benchmark: DataFrame, threshold: float = THRESHOLD) -> Iterator[Shared]:
    """Indexes of at most about INDEX_ITEMS items each that together hold the benchmark, at least one."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"\w"))
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield Shared(benchmark.sparkSession, Index([tuple(r) for r in own], threshold))


def uncontaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    for index in indexes(benchmark, threshold):
        docs = docs.where(~_leaks(index)("text"))
    return docs


def _leaks(index: Shared) -> Callable:
    @F.pandas_udf("boolean")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(index.value.search(t or "")) for t in texts], dtype=bool)

    return leaks


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``benchmark`` item that a row of ``documents`` holds."""
    return contaminated(documents(spark, tables_dir), read_table(spark, tables_dir, BENCHMARK))
