"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Anchors are the codewords of a covering code: the 64 bits are nine 7-bit blocks, each
covered with radius 1 by the perfect Hamming code, and one single bit.  Two fingerprints
that differ in at most ``t`` bits have a meeting point within ``t // 2`` flips of one and
``t - t // 2`` flips of the other.  A fingerprint is therefore sent to every anchor whose
cell it reaches with that many flips -- all anchors within the covering radius plus the
threshold that can matter, about 25 for two bits -- and compared with the others there.

The comparison at an anchor works on meeting points: all fingerprints around a point are
linked to one of them instead of to each other, so a large family of near copies costs
rows in proportion to its members, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.components import components
from runoff.llm.tables import documents, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CHUNK = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's word shingles, ASCII letters lower-cased.

    A bit is set if more than half of the shingles' XXH64 hashes (repeats included) have
    it.  A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    k = min(words, len(tokens))
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths)[: len(tokens) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    n = len(tokens) - k + 1
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a (signed) long column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, fingerprints("text"))


def _nearest_codewords() -> np.ndarray:
    """For each 7-bit value, the only codeword of the Hamming code within one bit."""
    code = [x for x in range(128) if not np.bitwise_xor.reduce([i + 1 for i in range(7) if x >> i & 1] or [0])]
    return np.array([min(code, key=lambda c: (c ^ x).bit_count()) for x in range(128)], np.uint64)


def _flips(most: int) -> np.ndarray:
    """All 64-bit masks with at most ``most`` bits set, fewest bits first."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(64), n)], np.uint64)


def _anchors(points: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """The anchor whose cell holds each point."""
    out = points & np.uint64(1 << 63)
    for shift in range(0, 63, 7):
        out |= nearest[(points >> np.uint64(shift)) & np.uint64(127)] << np.uint64(shift)
    return out


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has one long column ``fingerprint`` of distinct values.  Every link is
    between two fingerprints within the distance, and any two within it are connected
    through links; not every such pair is listed.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    nearest, flips, n_near = _nearest_codewords(), _flips(far), len(_flips(near))

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf["fingerprint"].to_numpy(np.int64)
            for i in range(0, len(values), 2048):
                own = values[i : i + 2048]
                at = np.sort(_anchors(own.view(np.uint64)[:, None] ^ flips, nearest), axis=1)
                new = np.ones(at.shape, bool)
                new[:, 1:] = at[:, 1:] != at[:, :-1]
                yield pd.DataFrame({"anchor": at[new].view(np.int64), "fingerprint": np.repeat(own, new.sum(axis=1))})

    def around_points(anchor: np.ndarray, own: np.ndarray) -> pd.DataFrame:
        points = own[:, None] ^ flips
        row, flip = np.nonzero(_anchors(points, nearest) == anchor[:, None])
        point, value, is_far = points[row, flip], own[row], flip >= n_near
        order = np.lexsort((value, is_far, point))
        point, value, is_far = point[order], value[order], is_far[order]
        first = np.flatnonzero(np.r_[True, point[1:] != point[:-1]]) if len(point) else np.array([], np.int64)
        group = np.repeat(first, np.diff(np.r_[first, len(point)]))
        linked = (value != value[group]) & ~is_far[group]
        return pd.DataFrame({"a": value[linked].view(np.int64), "b": value[group][linked].view(np.int64)}).drop_duplicates()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"anchor": [], "fingerprint": []}, dtype=np.int64)
        for pdf in batches:
            rest = pd.concat([rest, pdf], ignore_index=True)
            anchor = rest["anchor"].to_numpy(np.int64)
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if whole:
                yield shared(rest.iloc[:whole])
                rest = rest.iloc[whole:]
        yield shared(rest)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["anchor"].duplicated(keep=False)]
        return around_points(rows["anchor"].to_numpy(np.int64).view(np.uint64), rows["fingerprint"].to_numpy(np.int64).view(np.uint64))

    at_anchors = fingerprints.mapInPandas(replicate, "anchor long, fingerprint long")
    return at_anchors.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long")


def owners(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, component_id`` for every fingerprint of ``prints`` (``doc_id, fingerprint``)."""
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = components(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included.  NULL and wordless texts have fingerprint 0 and are linked like any other.  A
    NULL ``doc_id`` never becomes a component's id unless the component has no other.
    Repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    prints = saved(with_fingerprint(docs.select("doc_id", "text"), words).select("doc_id", "fingerprint"), "fingerprints")
    return prints.join(owners(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per component of near duplicates: that with the smallest ``doc_id``, NULL last."""
    keyed = with_fingerprint(docs.select("doc_id", "text"), words).select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint")
    prints = saved(keyed.groupBy("doc_id", "text_hash", "fingerprint").agg(F.count("*").alias("rows")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "rows")).alias("first")
    chosen = saved(prints.join(owners(prints, max_bits), "fingerprint").groupBy("root").agg(first).select("first.*"), "first-documents")
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("rows").alias("_rows"))
    kept = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    if not chosen.where("_rows > 1").isEmpty():
        kept = kept.where("_rows = 1").unionByName(kept.where("_rows > 1").dropDuplicates(["_id", "_hash"]))
    return kept.select(docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``: ``doc_id, fingerprint`` (hex), ``component_id``."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
