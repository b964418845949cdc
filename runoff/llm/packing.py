"""Packing of tokenized documents into training sequences by a grouping genetic algorithm.

Pieces of documents are dealt into blocks of bounded size.  For each block several islands
evolve packings: a crossover injects whole well-filled sequences of one packing into
another, drops the sequences that now hold a piece twice, and best-fits the displaced
pieces.  After each epoch the islands of a block exchange their best packings.  A block is
done as soon as it needs no more sequences than its tokens fill.  What stays in half-empty
sequences is pooled over all blocks and packed again.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runoff.llm.tables import Shared, documents, record_batches, saved
from runoff.llm.words import word_hashes

CAPACITY = 4096
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
#: Sequences less full than this are packed again with those of other blocks.
FULL = 0.995
#: Words that a task knows the ids of, and texts and words of letters that it tokenizes together.
CACHED_WORDS = 1 << 19
TEXTS_AT_ONCE = 512
WORDS_AT_ONCE = 512
#: Bytes of white space (0), ASCII letters and digits (1), ASCII marks (2), and all others (3).
KINDS = np.array([0 if c in b" \t\n\r" else 1 if chr(c).isalnum() and c < 128 else 2 if 32 < c < 127 and c != 39 else 3 for c in range(256)], np.uint8)

#: Settings of a vocabulary that lower-cases texts and leaves words of letters whole.
LOWER_CASE = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
LETTER_RUNS = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def token_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of a text that white space bounds, or a change between letters or digits and marks.

    Only ASCII characters bound parts, and apostrophes do not, as "'s" can be one token.
    """
    kind = KINDS[data]
    before, after = np.r_[np.uint8(0), kind[:-1]], np.r_[kind[1:], np.uint8(0)]
    starts = np.flatnonzero((kind > 0) & ((before == 0) | (before ^ kind == 3)))
    return starts, np.flatnonzero((kind > 0) & ((after == 0) | (after ^ kind == 3))) + 1


class Encoder:
    """Token ids of texts, as bytes of little-endian 32-bit numbers; what it has tokenized it knows by hash.

    The ids of all known words lie in one array; others tell, in order of the words' hashes,
    where those of each word start and how many they are.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()
        settings = json.loads(vocabulary)
        suffix = settings["model"].get("end_of_word_suffix")
        last = {t: i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)}
        #: Whether an id ends a word; only of use if every byte can.
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.together = sum(len(t) == len(suffix) + 1 for t in last) == 256
        self.ends[list(last.values())] = self.together
        #: The same model for words of ASCII letters in lower case, where the settings change nothing else in them.
        self.plain = None
        if (settings.get("normalizer"), settings.get("pre_tokenizer")) == (LOWER_CASE, LETTER_RUNS):
            self.plain = Tokenizer.from_str(json.dumps(settings | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))

    def word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word.

        Words of letters are tokenized many at a time, in one text, which takes half as long.  Each
        ends with at least one id that ends a word, so if there are as many of these as words,
        they tell the words apart.
        """
        plain, letters, single = [], [], []
        for word in words:
            (single if not (self.together and word.isalpha()) else plain if self.plain and word.isascii() else letters).append(word)
        for tokenizer, own in ((self.plain, plain), (self.tokenizer, letters)):
            runs = [own[i : i + WORDS_AT_ONCE] for i in range(0, len(own), WORDS_AT_ONCE)]
            texts = [" ".join(run) if own is letters else " ".join(run).lower() for run in runs]
            for run, found in zip(runs, tokenizer.encode_batch_fast(texts, add_special_tokens=False) if runs else ()):
                ids = np.array(found.ids, np.uint32)
                after = np.flatnonzero(self.ends[ids]) + 1
                if len(after) == len(run):
                    data, bounds = ids.tobytes(), [0, *(4 * after).tolist()]
                    yield from zip(run, (data[a:b] for a, b in zip(bounds, bounds[1:])))
                else:
                    single += run
        yield from zip(single, (array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)))

    def forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenize new ``words``, whose ``hashes`` are in order."""
        found = dict(self.word_ids(words))
        ids = [found[word] for word in words]
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.lengths = np.insert(self.hashes, at, hashes), np.insert(self.lengths, at, lengths)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text; those that hold an added token such as ``<|endoftext|>`` are tokenized whole."""
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, np.uint8)
        starts, ends = token_bounds(data)
        which, words = pd.factorize(word_hashes(data[KINDS[data] > 0], ends - starts))
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        new = np.flatnonzero(np.searchsorted(self.hashes, words) == np.searchsorted(self.hashes, words, "right"))
        if len(new):
            place = np.empty(len(words), np.int64)
            place[which] = np.arange(len(which))
            new = new[np.argsort(words[new])]
            own = place[new]
            self.learn(words[new], [joined[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist())])
        at = np.searchsorted(self.hashes, words)[which]
        lengths = self.lengths[at]
        after = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.repeat(self.starts[at] - after[:-1], lengths) + np.arange(after[-1])]
        bounds = after[np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))].tolist()
        for text, a, b in zip(texts, bounds, bounds[1:]):
            if any(token in text for token in self.added):
                yield array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
            else:
                yield ids[a:b].tobytes()


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every text: ``doc_id, piece, start, length, ids_crc32``.

    A text's token ids are followed by END_OF_TEXT; a NULL text is empty.  Only documents of
    more than ``capacity`` ids are cut.  ``vocabulary`` is the content of a tokenizer file
    whose tokens, except added ones such as ``<|endoftext|>``, never span the places where
    ``token_bounds`` cuts; what lies between them is tokenized once per task and then known
    by its 64-bit hash.  Texts that hold an added token are tokenized whole.
    """
    shared = Shared(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(shared.value), END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode([(t or "").encode() for t in part["text"].to_pylist()])):
                    data = ids + end
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        own = data[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                doc_id, piece, start, length, crc = map(list, zip(*rows))
                yield from record_batches(doc_id=pa.array(doc_id, part["doc_id"].type), piece=pa.array(piece, pa.int32()), start=start, length=length, ids_crc32=crc)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Pieces (by number) in sequences, with the free room of each sequence."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.sequences: list[list[int]] = []
        self.free: list[int] = []

    def add(self, pieces: list[int]) -> None:
        self.sequences.append(list(pieces))
        self.free.append(self.capacity - sum(self.lengths[p] for p in pieces))

    def best_fit(self, pieces: Iterator[int] | Sequence[int]) -> Packing:
        """Put each piece where it leaves the least room, or into a new sequence."""
        room = sorted((f, i) for i, f in enumerate(self.free))
        for p in pieces:
            at = bisect_left(room, (self.lengths[p], -1))
            if at < len(room):
                free, i = room.pop(at)
            else:
                free, i = self.capacity, len(self.sequences)
                self.sequences.append([])
                self.free.append(free)
            self.sequences[i].append(p)
            self.free[i] = free - self.lengths[p]
            insort(room, (self.free[i], i))
        return self

    @property
    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then room that is left in few of them."""
        return -len(self.sequences), sum(f * f for f in self.free)

    def numbers(self) -> list[int]:
        """The sequence of each piece."""
        out = [0] * len(self.lengths)
        for i, pieces in enumerate(self.sequences):
            for p in pieces:
                out[p] = i
        return out


def crossover(one: Packing, other: Packing, chance: random.Random) -> Packing:
    """A child that takes some of ``other``'s fullest sequences whole and keeps what it can of ``one``."""
    fullest = sorted(range(len(other.free)), key=other.free.__getitem__)[: max(1, len(other.free) // 2)]
    injected = chance.sample(fullest, max(1, len(fullest) // 2))
    child = Packing(one.lengths, one.capacity)
    for i in injected:
        child.add(other.sequences[i])
    taken = {p for i in injected for p in other.sequences[i]}
    displaced = []
    for pieces in one.sequences:
        if taken.isdisjoint(pieces):
            child.add(pieces)
        else:
            displaced += [p for p in pieces if p not in taken]
    return child.best_fit(sorted(displaced, key=one.lengths.__getitem__, reverse=True))


def evolve(lengths: Sequence[int], elites: Sequence[Sequence[int]], seed: int, capacity: int = CAPACITY) -> list[int]:
    """The best packing that one island finds, starting from ``elites``, as a sequence number per piece."""
    chance, least = random.Random(seed), -(-sum(lengths) // capacity)
    population = []
    for numbers in elites:
        sequences: dict[int, list[int]] = {}
        for p, i in enumerate(numbers):
            sequences.setdefault(i, []).append(p)
        population.append(Packing(lengths, capacity))
        for pieces in sequences.values():
            population[-1].add(pieces)
    longest_first = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    while len(population) < 4:
        spread = 0.1 * capacity * len(population)
        order = sorted(longest_first, key=lambda p: lengths[p] + spread * chance.random(), reverse=True)
        population.append(Packing(lengths, capacity).best_fit(order))
    for _ in range(GENERATIONS):
        population = sorted(population, key=lambda x: x.fitness, reverse=True)[:4]
        if len(population[0].sequences) <= least:
            break
        population += [crossover(*chance.sample(population[:4], 2), chance) for _ in range(3)]
    return max(population, key=lambda x: x.fitness).numbers()


def pack_blocks(blocks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``blocks`` (``block, pieces`` with a ``length`` each) with ``places``: sequence, offset and fill per piece."""

    @F.pandas_udf("array<int>")
    def start(lengths: pd.Series) -> pd.Series:
        return pd.Series([Packing(x, capacity).best_fit(np.argsort(-np.array(x), kind="stable").tolist()).numbers() for x in map(list, lengths)])

    @F.pandas_udf("array<int>")
    def island(lengths: pd.Series, elites: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series([evolve(list(map(int, x)), [list(map(int, e)) for e in es], int(s), capacity) for x, es, s in zip(lengths, elites, seeds)])

    @F.pandas_udf("array<struct<sequence int, offset long, fill long>>")
    def places(lengths: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for own, at in zip(lengths, numbers):
            fill = dict.fromkeys(map(int, at), 0)
            offsets = []
            for n, i in zip(map(int, own), map(int, at)):
                offsets.append(fill[i])
                fill[i] += n
            out.append([{"sequence": int(i), "offset": o, "fill": fill[int(i)]} for i, o in zip(at, offsets)])
        return pd.Series(out)

    lengths = F.transform("pieces", lambda p: p["length"])
    least = F.ceil(F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b) / capacity)
    state = saved(blocks.withColumn("elites", F.array(start(lengths))), "packings")
    for epoch in range(EPOCHS):
        is_open = F.array_max(F.element_at("elites", 1)) + 1 > least
        if state.where(is_open).isEmpty():
            break
        islands = state.where(is_open).withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        seed = F.xxhash64("block", "island", F.lit(epoch))
        found = islands.select("block", island(lengths, "elites", seed).alias("packing"))
        # The shortest packing comes first, so the next epoch and the result find it there.
        elites = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct(F.array_max("packing").alias("last"), "packing"))).alias("found"))
        state = saved(
            state.join(elites, "block", "left").select("block", "pieces", F.coalesce(F.transform("found", lambda e: e["packing"]), "elites").alias("elites")),
            "packings",
        )
    return state.withColumn("places", places(lengths, F.element_at("elites", 1))).drop("elites")


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands, without gaps.

    ``pieces`` needs a long column ``length`` of 1 to ``capacity``.  All rows are placed,
    repeated ones too; no rows give no rows.
    """
    own = pieces.columns
    numbered = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    done, left, turn, count = [], numbered, 0, numbered.count()
    before = None
    while True:
        blocks = max(1, -(-count // block_pieces))
        last = blocks == 1 or (before is not None and blocks > 0.9 * before)
        dealt = left.groupBy(F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(blocks)).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("length", "_row", *[c for c in own if c != "length"]))).alias("pieces")
        )
        packed = pack_blocks(dealt.repartition(min(blocks, 10_000), "block"), capacity)
        rows = packed.select("block", F.explode(F.arrays_zip("pieces", "places")).alias("x")).select("block", "x.pieces.*", "x.places.*")
        rows = saved(rows, "packed")
        full = F.lit(True) if last else F.col("fill") >= FULL * capacity
        number = F.lit(turn << 56) + F.col("block") * (1 << 20) + F.col("sequence")
        done.append(rows.where(full).select(*own, number.alias("sequence_id"), "offset"))
        if last:
            break
        left, turn, before = rows.where(~full).select(numbered.columns), turn + 1, blocks
        count = left.count()
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file ``name`` of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in as few training sequences of 4096 tokens as the packing finds."""
    return pack(tokenize(documents(spark, tables_dir), read_vocabulary()))
