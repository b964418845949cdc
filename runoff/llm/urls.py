"""URL allow and block lists, looked up in Bloom filter cascades.

A cascade answers "is this key listed?" exactly for every key of a known universe, without
a join.  Its first level is a Bloom filter of the listed keys, the second one of the
universe's keys that the first lets through wrongly, the third of the listed keys that the
second catches wrongly, and so on until nothing is wrong.  The universe here is every rule
that could apply to any URL of the corpus: each of its host's parent domains with each
beginning of its path that is as long as some rule's path.

Only the filters are sent to the executors.  The first level is sized so that about as many
false positives are expected as keys are listed, so the whole cascade takes a number of
bits in proportion to the list, whatever the corpus holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.tables import PAGES, Shared, saved
from runoff.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Host, path and verdict; a rule holds for the host and all its subdomains.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """All rules that could apply to a URL, as host and path in one text, the longest first."""
    labels = F.split(host, "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.struct(
        (F.length(h) + n).alias("size"), F.length(h).alias("host_size"), F.concat(h, F.substr(path, F.lit(1), n)).alias("key")
    ))))
    return F.transform(F.sort_array(keys, asc=False), lambda k: k["key"])


def hashes(key: Column) -> Column:
    """Two independent 64-bit hashes of a key."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit("second")).alias("b"))


@dataclass
class Bloom:
    """A Bloom filter over pairs of hashes."""

    words: np.ndarray
    probes: int
    salt: int

    def bits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The bit numbers of each key, one row per probe."""
        step = (b.view(np.uint64) ^ np.uint64(self.salt * 0x9E3779B97F4A7C15 % 2**64)) | np.uint64(1)
        start = a.view(np.uint64) * np.uint64(2 * self.salt + 1)
        turns = np.arange(1, self.probes + 1, dtype=np.uint64)[:, None]
        mixed = start + turns * step
        mixed ^= mixed >> np.uint64(32)
        return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(16)) % np.uint64(64 * len(self.words))

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.bits(a, b)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def bloom(keys: DataFrame, count: int, rate: float, salt: int) -> Bloom:
    """A filter of ``count`` keys (columns ``a, b``) with the false-positive rate, built on the executors."""
    probes = max(1, round(-math.log2(rate)))
    empty = Bloom(np.zeros(max(1, math.ceil(count * probes / math.log(2) / 64)), np.uint64), probes, salt)

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            at = np.unique(empty.bits(pdf["a"].to_numpy(np.int64), pdf["b"].to_numpy(np.int64)))
            yield pd.DataFrame({"word": (at >> np.uint64(6)).view(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    words = keys.select("a", "b").mapInPandas(positions, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = empty.words.copy()
    filled[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return Bloom(filled, probes, salt)


@dataclass
class Cascade:
    """Bloom filters whose even levels hold listed keys and odd levels unlisted ones."""

    levels: list[Bloom]

    def listed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(a), bool), np.arange(len(a))
        for depth, level in enumerate(self.levels):
            passed = level.has(a[open_], b[open_])
            out[open_[~passed]] = depth % 2 == 1
            open_ = open_[passed]
        out[open_] = len(self.levels) % 2 == 1
        return out


def cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that tells ``listed`` keys from all others of ``universe`` (columns ``a, b``).

    Repeated keys do not matter.  An empty list gives a cascade that lists nothing.
    """
    listed = saved(listed.select("a", "b").distinct(), "listed-keys")
    count = listed.count()
    if not count:
        return Cascade([])
    others = universe.select(F.approx_count_distinct("a")).first()[0]
    levels = [bloom(listed, count, min(0.5, count / max(1, 2 * others)), 1)]
    inside, outside = listed, saved(passing(universe, levels[0]).distinct().join(listed, ["a", "b"], "left_anti"), "false-positives")
    while count := outside.count():
        levels.append(bloom(outside, count, 0.5, len(levels) + 1))
        inside, outside = outside, saved(passing(inside, levels[-1]), "false-positives")
    return Cascade(levels)


def passing(keys: DataFrame, level: Bloom) -> DataFrame:
    """The keys that a filter lets through."""
    shared = Shared(keys.sparkSession, level)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[shared.value.has(pdf["a"].to_numpy(np.int64), pdf["b"].to_numpy(np.int64))]

    return keys.select("a", "b").mapInPandas(keep, "a long, b long")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` of each ``url``.

    A rule applies to its host and all subdomains if the URL's path starts with the rule's.
    The longest rule decides, of equally long ones that with the longer host.  Without a rule
    ``rule`` is NULL and the verdict ``default``; so it is for a NULL url or one without
    ``://``, whose host and path are empty.  Columns of these names in ``pages`` are replaced.
    """
    spark = pages.sparkSession
    lengths = sorted({len(p) for _, p, _ in rules}) or [0]
    parsed = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    keyed = parsed.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("_keys").alias("key")).select(hashes(F.col("key")).alias("h")).select("h.*")
    listed = {}
    for verdict in (ALLOW, BLOCK):
        own = [(h + p,) for h, p, v in rules if v == verdict]
        listed[verdict] = cascade(spark.createDataFrame(own, "key string").select(hashes(F.col("key")).alias("h")).select("h.*"), universe)
    shared = Shared(spark, listed)

    @F.pandas_udf("struct<at int, verdict string>")
    def first_listed(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        """Place of the first listed key of each row, and its list."""
        sizes = np.fromiter(map(len, a), np.int64, len(a))
        row, start = np.repeat(np.arange(len(a)), sizes), np.cumsum(sizes) - sizes
        both = [np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (a, b)]
        at, verdict = np.zeros(len(a), np.int64), np.full(len(a), None, object)
        found = {v: c.listed(*both) for v, c in shared.value.items()}
        hit = np.flatnonzero(found[ALLOW] | found[BLOCK])[::-1]
        at[row[hit]] = hit - start[row[hit]] + 1
        verdict[row[hit]] = np.where(found[ALLOW][hit], ALLOW, BLOCK)
        return pd.DataFrame({"at": at, "verdict": verdict})

    found = first_listed(F.transform("_keys", lambda k: F.xxhash64(k)), F.transform("_keys", lambda k: F.xxhash64(k, F.lit("second"))))
    return (
        keyed.withColumn("_found", found)
        .withColumns({
            "rule": F.when(F.col("_found.at") > 0, F.element_at("_keys", F.greatest(F.col("_found.at"), F.lit(1)))),
            "verdict": F.coalesce("_found.verdict", F.lit(default)),
        })
        .drop("_keys", "_found")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every row of ``pages`` by its url: ``page_id, host, path, rule, verdict``."""
    return judge(read_table(spark, tables_dir, PAGES).select("page_id", "url")).drop("url")
