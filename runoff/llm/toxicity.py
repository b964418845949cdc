"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

The lexicon holds words and word beginnings that labelled toxic documents use far more
often than others.  Its trie is intersected with a Levenshtein automaton, so that one walk
over a word finds any entry within one edit.  A window of words around each hit tells
quoted terms from terms used as abuse.  A logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.langid import in_fold
from runoff.llm.tables import LABELS, Shared, documents, record_batches, saved
from runoff.sources.tables import read_table

#: Labelled documents that the lexicon and the model are learned from, at most about this many.
TRAINING_ROWS = 10_000
#: Lengths of the word beginnings that may become entries.
STEMS = range(4, 9)
#: Terms whose counts a task holds before it passes them on.
COUNTED_TERMS = 1 << 17
#: Shortest entry that is also matched with one edit.
EDITED_LENGTH = 5
#: Words on either side of a hit that are searched for quotation marks.
WINDOW = 8
#: Likelihood ratio from which a term counts as a mark of toxic documents.
LEAST_RATIO = 16.0
END = "$"
LETTERS = re.compile(r"[^\W\d_]+")
#: Words may hold digits and masking signs between letters, two before the first one and asterisks behind the last one.
MASKED = r"[\d_*@$#!%&+|]{0,2}[^\W\d_]+(?:[\d_*@$#!%&+|]+[^\W\d_]+)*\**"
WORDS = re.compile(MASKED)
TOKENS = re.compile(MASKED + "|[\"“”„«»‹›]")
QUOTES = frozenset("\"“”„«»‹›")
EXACT, EDITED = 1, 2


class State(dict):
    """A state of the determinised automaton: next states by character, made when first needed.

    It stands for a set of trie nodes with the edits spent on reaching them.  ``hit`` is
    the best kind of match among the words that lead here.
    """

    __slots__ = ("hit", "lexicon", "places")

    def __init__(self, lexicon: Lexicon, places: frozenset) -> None:
        self.lexicon, self.places = lexicon, places
        self.hit = lexicon.kind(places)

    def __missing__(self, char: str) -> State:
        self[char] = out = self.lexicon.step(self, char)
        return out


class Lexicon:
    """Entries in a trie; an entry matches a word that begins with it, the word's end included.

    ``ends_here$`` matches the whole word only.  Entries of EDITED_LENGTH letters or more
    also match with one letter inserted, left out or replaced after the first one.  In a
    masked word such as ``st**id`` each digit or sign stands for any letter.
    ``known`` are ordinary words, which are never taken for misspellings.
    """

    def __init__(self, entries: Iterable[str], known: Iterable[str] = ()) -> None:
        self.entries, self.known = sorted(entries), frozenset(known)
        self.trie: list[dict[str, int]] = [{}]
        self.final: list[bool] = [False]
        self.editable: list[bool] = [False]
        for entry in self.entries:
            at, edits = 0, len(entry.rstrip(END)) >= EDITED_LENGTH
            for char in entry:
                if char not in self.trie[at]:
                    self.trie[at][char] = len(self.trie)
                    self.trie.append({})
                    self.final.append(False)
                    self.editable.append(False)
                at = self.trie[at][char]
                self.editable[at] |= edits
            self.final[at] = True
        self.states: dict[frozenset, State] = {}
        self.start = self.state({(0, 0)})

    def __reduce__(self) -> tuple:
        return Lexicon, (self.entries, self.known)

    def state(self, places: set) -> State:
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = State(self, key)
        return self.states[key]

    def kind(self, places: frozenset) -> int:
        kinds = {EXACT if edits == 0 else EDITED for at, edits in places if self.final[at]}
        return min(kinds, default=0)

    def step(self, state: State, char: str) -> State:
        """Where one more character leads: matched, replaced, inserted, or after letters left out."""
        if state.hit == EXACT:
            return state
        out = {(at, edits) for at, edits in state.places if self.final[at]}
        for at, edits in state.places:
            if char in self.trie[at]:
                out.add((self.trie[at][char], edits))
            if edits or not at:
                continue
            if self.editable[at] and char != END:
                out.add((at, 1))
            for left_out, after in self.trie[at].items():
                if self.editable[after] and left_out != END:
                    if char != END:
                        out.add((after, 1))
                    if char in self.trie[after]:
                        out.add((self.trie[after][char], 1))
        return self.state(out)

    def match(self, word: str) -> int:
        """EXACT, EDITED, or 0 if no entry is within reach of the lower-case word."""
        state = self.start
        for char in word + END:
            state = state[char]
            if not state.places:
                break
        if state.hit != EXACT and word in self.known:
            return 0
        return state.hit or (0 if word.isalpha() else self.match_masked(word))

    def match_masked(self, word: str) -> int:
        """EDITED if an entry fits with any letter in place of each digit or sign, of which two letters bear one."""
        letters = sum(map(str.isalpha, word))
        if letters < max(3, 2 * (len(word) - letters)):
            return 0
        nodes = {0}
        for char in word + END:
            if char.isalpha() or char == END:
                nodes = {self.trie[at][char] for at in nodes if char in self.trie[at]}
            else:
                nodes = {after for at in nodes for letter, after in self.trie[at].items() if letter != END}
            if any(self.final[at] for at in nodes):
                return EDITED
        return 0


def lowered(text: str) -> str:
    """The text in lower case, with another masking sign for END."""
    return text.lower().replace(END, "*")


def with_parts(word: str) -> list[str]:
    """A word and, if digits or signs join several, each of them."""
    return [word] if word.isalpha() else list(dict.fromkeys([word, *LETTERS.findall(word)]))


def matches(word: str, lexicon: Lexicon) -> list[int]:
    """The kinds of match of the words that digits or signs join, or else that of the whole as one misspelt word."""
    if word.isalpha():
        return [kind] if (kind := lexicon.match(word)) else []
    return [kind for part in LETTERS.findall(word) if (kind := lexicon.match(part))] or [kind for kind in [lexicon.match(word)] if kind]


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Logarithms of the counts of abusive, misspelt and quoted terms in the whole text."""
    lower = lowered(text or "")
    hits = {w: kinds for w in set(WORDS.findall(lower)) if (kinds := matches(w, lexicon))}
    counts = [0, 0, 0]
    if hits:
        tokens = TOKENS.findall(lower)
        for i, token in enumerate(tokens):
            if token in hits:
                before, after = tokens[max(0, i - WINDOW) : i], tokens[i + 1 : i + 1 + WINDOW]
                quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
                for kind in hits[token]:
                    counts[2 if quoted else kind - 1] += 1
    return [float(x) for x in np.log1p(counts)]


@dataclass
class Model:
    """A lexicon with the weights of the features; the last weight is the constant."""

    lexicon: Lexicon
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0, -3.0])


def learn_entries(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic documents beyond chance.

    ``labelled`` has ``text`` and ``toxic``.  An entry's documents must be toxic so much
    more often than others that chance hardly gives such a likelihood ratio.  Words of a
    document that was copied many times reach it too, but always between the same
    neighbours; so an entry counts for no more documents than it has pairs of neighbours.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def counted() -> Iterator[pa.RecordBatch]:
            terms = list(seen[0].keys() | seen[1].keys())
            yield from record_batches(term=terms, clean=[seen[0][t] for t in terms], toxic=[seen[1][t] for t in terms])
            for counter in seen:
                counter.clear()

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {part + END for w in set(WORDS.findall(lowered(text.as_py()))) for part in with_parts(w)}
                seen[int(toxic.as_py())].update({w[:n] for w in words for n in STEMS if len(w) >= n} | {w for w in words if len(w) > 3})
                if sum(map(len, seen)) > COUNTED_TERMS:
                    yield from counted()
        yield from counted()

    sizes = labelled.groupBy("toxic").count().collect()
    n = {int(r["toxic"]): r["count"] for r in sizes}
    if len(n) < 2:
        return []
    share = n[1] / (n[0] + n[1])
    counts = labelled.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    frequent = saved(counts.where("toxic >= 3 and toxic > 3 * clean"), "lexicon-candidates")
    likely = {r["term"] for r in frequent.where(_likelihood_ratio("toxic", share) > LEAST_RATIO).select("term").collect()}

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch["text"].to_pylist():
                words = ["", *(w + END for w in WORDS.findall(lowered(text))), ""]
                for before, whole, after in zip(words, words[1:], words[2:]):
                    for word in [part + END for part in with_parts(whole[:-1])]:
                        found.update((t, before, after) for t in {word, *(word[:n] for n in STEMS)} & likely)
            term, before, after = map(list, zip(*found)) if found else ([], [], [])
            yield from record_batches(term=term, before=before, after=after)

    around = labelled.where("toxic = 1").select("text").mapInArrow(surroundings, "term string, before string, after string")
    diverse = around.groupBy("term").agg(F.count_distinct("before", "after").alias("places"))
    support = F.least("toxic", "places")
    rows = frequent.join(diverse, "term").withColumn("support", support).where("10 * places >= toxic").where(_likelihood_ratio("support", share) > LEAST_RATIO).collect()
    found = {r["term"]: r["toxic"] for r in rows}
    # A beginning gives way to a longer one that stands in nearly all of its documents.
    full = {t for t in found if not any(x != t and x.startswith(t) and found[x] >= 0.9 * found[t] for x in found)}
    return sorted(t for t in full if not any(t[:k] in full for k in range(1, len(t))))


def _likelihood_ratio(toxic: str, share: float) -> Column:
    """Twice the log-likelihood ratio of a term's own share of toxic documents against ``share``."""
    t, c = F.col(toxic), F.col("clean")
    own = t / (t + c)
    return 2 * (t * F.log(own / share) + F.when(c > 0, c * F.log((1 - own) / (1 - share))).otherwise(0.0))


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from about ``rows`` labelled documents, picked by a hash of ``doc_id``.

    Rows with a NULL text or label are left out.  Without both kinds of label the model has
    an empty lexicon and finds nothing toxic.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    every = max(1, labels.count() // rows)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    labelled = saved(docs.select("doc_id", "text").where("text is not null").join(picked, "doc_id"), "labelled-documents")
    entries = learn_entries(labelled)

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(entries)
        for batch in batches:
            words = {w for t in batch["text"].to_pylist() for x in set(WORDS.findall(lowered(t))) for w in with_parts(x)}
            yield from record_batches(word=[w for w in words if lexicon.match(w) == EDITED])

    known = labelled.where("toxic = 0").select("text").mapInArrow(ordinary, "word string").distinct()
    lexicon = Lexicon(entries, [r[0] for r in known.collect()])
    table = with_features(labelled, lexicon).select("features", "toxic").toPandas()
    if table["toxic"].nunique() < 2:
        return Model(lexicon)
    return Model(lexicon, fit_weights(np.stack(table["features"]), table["toxic"].to_numpy(float)).tolist())


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the array column ``features`` of ``text``."""
    shared = Shared(docs.sparkSession, lexicon)

    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), shared.value) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn("features", extract("text"))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    NULL and empty texts get the score of a text without any term of the lexicon.
    """
    logit = sum((F.col("features")[i] * w for i, w in enumerate(model.weights[:-1])), F.lit(model.weights[-1]))
    scored = with_features(docs, model.lexicon).withColumn("score", 1 / (1 + F.exp(-logit))).drop("features")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that the model has not seen.
    """
    docs = documents(spark, tables_dir)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train(docs.where(~held_out), read_table(spark, tables_dir, LABELS).where(~held_out))
    return score(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
