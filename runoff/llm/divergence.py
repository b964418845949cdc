"""How the vocabulary of each source differs from the other sources of its language.

Shares of terms are whole billionths and the distance of two shares is a whole number, so
results do not depend on the order of summation.  The terms that mark a source are found by
dominance: a term with more occurrences in the source, fewer in the language and an earlier
spelling never ranks behind another, so a partition needs to pass on only the terms that
fewer than ``TOP`` others dominate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.llm.tables import documents, record_batches, saved

MIN_DOCUMENTS = 10
TOP = 10
#: Counted terms that a task holds before it passes them on.
HELD_TERMS = 1 << 20
#: Rows among which a task looks for dominated terms at once.
BAND_ROWS = 1 << 17
#: Letters lower-cased, and white space for all other ASCII characters.
TERM_BYTES = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: partial counts of terms, and a row without term for each group.

    A term is a run of ASCII letters, lower-cased, and of any other than ASCII characters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in groups.items():
                for batch in record_batches(term=[None, *n], n=[0, *n.values()], documents=[0, *map(docs.__getitem__, n)]):
                    term = pc.cast(pa.array(batch["term"].to_pylist(), pa.binary()), pa.string())
                    own = [pa.array([x] * len(batch), pa.string()) for x in (lang, source)]
                    yield pa.RecordBatch.from_arrays([*own, term, batch["n"], batch["documents"]], ["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for text, lang, source in zip(*(batch[c].to_pylist() for c in ("text", "lang", "source"))):
                n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                words = text.encode().translate(TERM_BYTES).split()
                before = len(n)
                n.update(words)
                docs.update(set(words))
                held += len(n) - before
                if held > HELD_TERMS:
                    yield from rows()
                    groups, held = {}, 0
        yield from rows()

    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return filled.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def shares(counts: np.ndarray, tokens: np.ndarray | int, terms: np.ndarray | int) -> np.ndarray:
    """One more than the smoothed shares in whole billionths, by long division so that no product overflows."""
    left, whole = counts + 2, tokens + 2 * terms
    out = np.zeros_like(left)
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // whole
        left = left % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The part of a triangular discrimination that one term adds, rounded down."""
    return (p - q) * (p - q) // (p + q)


def vocabulary(counted: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, total, counts``: the terms of each language in at least ``min_documents``, with their count per source."""
    # Both groupings keep this partitioning, so the counts are shuffled once.
    per_source = counted.where("term IS NOT NULL").repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = per_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.where(F.col("documents") >= min_documents).drop("documents")


def group_sizes(counted: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, terms, tokens, sources``: size of each language's vocabulary, and each source with its ``tokens``."""
    groups = counted.where("term IS NULL").select("lang", "source", F.lit(0).cast("long").alias("n"))
    own = terms.select("lang", F.explode("counts").alias("x")).select("lang", "x.*").unionByName(groups).groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    sources = own.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "tokens"))).alias("sources"))
    sizes = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("total").alias("tokens"))
    return sources.join(sizes, "lang", "left").select("lang", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("terms", "tokens")], "sources")


def source_pairs(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of every two sources of a language, both ways."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, list[str]] = {}
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for a, b in zip(cuts, cuts[1:]):
                lang, part = langs[a], batch.slice(a, b - a)
                sources = part["sources"][0].as_py()
                names[lang] = [s["source"] for s in sources]
                tokens, count = np.array([s["tokens"] for s in sources]), part["terms"][0].as_py()
                total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                step = max(1, (1 << 20) // len(sources))
                for at in range(0, len(part), step):
                    counts = part["counts"].slice(at, step)
                    flat, size = counts.flatten(), np.diff(counts.offsets.to_numpy())
                    column = pc.index_in(flat.field("source"), pa.array(names[lang], pa.string())).to_numpy()
                    matrix = np.zeros((len(counts), len(sources)), np.int64)
                    matrix[np.repeat(np.arange(len(counts)), size), column] = flat.field("n").to_numpy()
                    p = shares(matrix, tokens, count)
                    for i in range(len(sources) - 1):
                        total[i, i + 1 :] += distance(p[:, i + 1 :], p[:, i : i + 1]).sum(axis=0)
        for lang, total in sums.items():
            i, j = np.triu_indices(len(total), 1)
            own = np.array(names[lang], object)
            yield from record_batches(lang=pa.array([lang] * len(i), pa.string()), a=pa.array(own[i], pa.string()), b=pa.array(own[j], pa.string()), value=pa.array(total[i, j]))

    with_sizes = terms.select("lang", "term", "counts").join(sizes.select("lang", "terms", "sources"), "lang")
    parts = with_sizes.select("lang", "terms", "sources", "counts").mapInArrow(add_up, "lang string, a string, b string, value long")
    # Languages without terms have pairs as well.
    others = F.expr("filter(sources, (s, i) -> i > at)")
    pairs = sizes.select("lang", "sources", F.posexplode("sources").alias("at", "a")).select("lang", F.col("a.source").alias("a"), F.explode(others).alias("b"))
    sums = parts.unionByName(pairs.select("lang", "a", F.col("b.source").alias("b"), F.lit(0).cast("long").alias("value"))).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x")
    return sums.select("lang", both, "value").select("lang", "x.*", "value")


def undominated(n: np.ndarray, total: np.ndarray, spelling: np.ndarray, top: int) -> np.ndarray:
    """Indexes of the terms that fewer than ``top`` others dominate.

    One term dominates another that has no higher ``n``, no lower ``total`` and a later
    ``spelling``.  It is enough to look among those kept: whatever ``top`` terms dominate,
    ``top`` kept ones do.
    """
    order = np.lexsort((spelling, total, -n))
    kept = np.empty(0, np.int64)
    for at in range(0, len(order), 1024):
        new = order[at : at + 1024]
        below = lambda rows, others: (total[others] <= total[rows][:, None]) & (spelling[others] <= spelling[rows][:, None])
        count = below(new, kept).sum(axis=1)
        new, count = new[count < top], count[count < top]
        count += np.tril(below(new, new), -1).sum(axis=1)
        kept = np.concatenate([kept, new[count < top]])
    return kept


def skyband(cells: DataFrame, top: int = TOP) -> DataFrame:
    """The rows of ``cells`` (``lang, source, term, n, total``) that fewer than ``top`` others of their group in the partition dominate."""

    def reduce(table: pa.Table) -> pa.Table:
        n, total = (table[c].to_numpy() for c in ("n", "total"))
        spelling = pc.rank(table["term"].combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
        keys = [table[c].combine_chunks().dictionary_encode() for c in ("lang", "source")]
        group = keys[0].indices.to_numpy().astype(np.int64) * len(keys[1].dictionary) + keys[1].indices.to_numpy()
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        return table.take(np.concatenate([rows[undominated(n[rows], total[rows], spelling[rows], top)] for rows in parts]))

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = None, 0
        for batch in batches:
            if len(batch):
                table = pa.Table.from_batches([batch])
                held, new = pa.concat_tables([held, table]) if held else table, new + len(batch)
                if new > BAND_ROWS:
                    held, new = reduce(held), 0
        if held:
            yield from reduce(held).combine_chunks().to_batches()

    return cells.select("lang", "source", "term", "n", "total").mapInArrow(pass_on, "lang string, source string, term string, n long, total long")


def marking_terms(terms: DataFrame, sizes: DataFrame, top: int = TOP) -> DataFrame:
    """``lang, source, item, value, rank``: the ``top`` terms by which each source exceeds its language."""

    @F.pandas_udf("long")
    def excess(n: pd.Series, source_tokens: pd.Series, total: pd.Series, tokens: pd.Series, count: pd.Series) -> pd.Series:
        p = shares(n.to_numpy(), source_tokens.to_numpy(), count.to_numpy())
        q = shares(total.to_numpy(), tokens.to_numpy(), count.to_numpy())
        return pd.Series(np.where(p > q, distance(p, q), -1))

    cells = terms.select("lang", "term", "total", F.explode("counts").alias("x")).select("lang", "x.source", "term", "x.n", "total")
    band = skyband(skyband(cells, top).repartition("lang", "source"), top)
    groups = sizes.select("lang", "terms", "tokens", F.explode("sources").alias("x")).select("lang", "x.source", "terms", "tokens", F.col("x.tokens").alias("source_tokens"))
    valued = band.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), excess("n", "source_tokens", "total", "tokens", "terms").alias("value"))
    return ranked(valued.where("value >= 0")).where(F.col("rank") <= top)


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` within their source: highest ``value`` first, then the earlier ``item`` by its UTF-8 bytes."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def audit(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances between sources (``pair``) and their marking terms (``term``).

    ``docs`` needs ``text, lang, source``; NULLs are empty strings, other columns are ignored and
    repeated rows count.  A source without terms has pairs but no terms; no documents give no rows.
    """
    counted = saved(count_terms(docs), "term-counts")
    terms = saved(vocabulary(counted), "vocabulary")
    sizes = saved(group_sizes(counted, terms), "source-sizes")
    parts = {"pair": ranked(source_pairs(terms, sizes)), "term": marking_terms(terms, sizes)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language of ``documents``, and each source's marking terms."""
    return audit(documents(spark, tables_dir))
