"""Residual bootstrap of the chain ladder (England and Verrall 1999, England 2002).

For every segment with ``dof > 0`` and a non-empty pool of scaled residuals:

1. *Resample.*  Each replicate draws, for every past cell, a residual ``r*`` from the
   pool uniformly with replacement and sets ``X* = m + r* sqrt(|m|)``.
2. *Refit.*  The pseudo triangle is cumulated and its factors re-estimated; future
   means ``m*`` are projected from its own latest diagonal.
3. *Process noise.*  Over-dispersed Poisson draws around ``m*``
   (:mod:`runoff.functions.draws`).  Draws of one family add up, so per origin and
   replicate one draw covers the positive means and one the negative ones.

How it runs on Spark:

* A segment's past cells, bounded by its calendar grid, are gathered into one row.  Each
  row is repeated for every block of replicates, so that a segment with a large triangle or
  many replicates spreads over many tasks.
* The three steps work on one such row after the other with NumPy
  (:mod:`runoff.functions.replicates`) and run in one pass, as a :class:`Simulation`.
  Pseudo cells, of which there are cells x replicates, leave their task only if asked for.
* Draws depend only on ``(seed, segment, replicate, origin, dev)`` through
  ``xxhash64``; results are identical under any partitioning and after retries.

Samples are *packed* if they have one row per segment and block, with lists of replicates;
the summaries in :mod:`runoff.operators.margins` read them without unpacking.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from runoff.functions.keys import as_list, join_keys
from runoff.functions.replicates import projected, resampled, with_noise

# Ship the steps inside the tasks, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
from runoff.operators.chain_ladder import fit


def _lit(x: int | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def bootstrap_segments(
    residuals: DataFrame,
    disp: DataFrame,
    by: str | Sequence[str],
    replicates: int | Column = 999,
    seed: int | Column = 0,
) -> DataFrame:
    """Segments that can be bootstrapped, with their residual pool.

    The pool holds the non-NULL residuals times ``adjust``, ordered by origin and
    development so that a pool index names the same residual on every run.  Its
    length is bounded by the number of past cells of the grid.  ``replicates`` and
    ``seed`` may be Columns over the segment key (one value per segment).
    Returns ``by, phi, _n_replicates, _seed, pool``.
    """
    by = as_list(by)
    scaled = join_keys(
        residuals.where(F.col("residual").isNotNull()).select(*by, "origin_idx", "dev", "residual"),
        disp.select(*by, "adjust"),
        by,
    )
    pools = scaled.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("origin_idx", "dev", (F.col("residual") * F.col("adjust")).alias("r")))).alias(
            "cells"
        )
    )
    pools = pools.select(*by, F.transform("cells", lambda c: c["r"]).alias("pool"))
    seg = join_keys(disp.where(F.col("dof") > 0).select(*by, "phi"), pools, by).where(F.size("pool") > 0)
    return seg.select(
        *by,
        "phi",
        _lit(replicates).cast("int").alias("_n_replicates"),
        _lit(seed).cast("bigint").alias("_seed"),
        "pool",
    )


PSEUDO_CELLS_PER_BLOCK = 500_000
PSEUDO_CELLS_PER_TASK = 20_000_000
#: Pseudo cells computed at once, few enough for the processor's cache.
PSEUDO_CELLS_AT_ONCE = 16_000
#: Blocks whose results are passed on at once.
ROWS = 8


def _triangle_blocks(residuals: DataFrame, segments: DataFrame, by: list[str]) -> DataFrame:
    """One row per segment and block of replicates, with the past ``cells`` ordered by development.

    ``_first`` is the block's first replicate and ``_count`` how many it has.
    """
    cell = F.struct("dev", F.col("origin_idx").cast("int").alias("origin_idx"), F.col("fitted").cast("double").alias("fitted"), F.col("incremental").cast("double").alias("incremental"))
    cells = residuals.groupBy(*by).agg(F.max("valuation_idx").cast("int").alias("valuation_idx"), F.sort_array(F.collect_list(cell)).alias("cells"))
    whole = join_keys(cells, segments, by).where(F.col("_n_replicates") > 0)
    total = whole.agg(F.sum(F.size("cells").cast("bigint") * F.col("_n_replicates"))).first()[0] or 0
    tasks = max(residuals.sparkSession.sparkContext.defaultParallelism, min(-(-total // PSEUDO_CELLS_PER_TASK), 100_000))
    step = F.greatest(F.lit(1), F.floor(PSEUDO_CELLS_PER_BLOCK / F.size("cells"))).cast("int")
    blocks = whole.withColumn("_first", F.explode(F.sequence(F.lit(1), F.col("_n_replicates"), step)))
    blocks = blocks.withColumn("_count", F.least(step, F.col("_n_replicates") - F.col("_first") + 1))
    keyed = blocks.withColumn("_key", F.xxhash64("_seed", *by)).drop("_n_replicates", "_seed")
    return keyed.repartition(int(tasks), "_key", "_first")


def _lists(matrices: Sequence[np.ndarray]) -> pa.Array:
    """Matrices as lists of lists."""
    widths = np.concatenate([np.full(len(m), m.shape[1]) for m in matrices])
    inner = pa.ListArray.from_arrays(np.r_[0, np.cumsum(widths)].astype(np.int32), np.concatenate([m.ravel() for m in matrices]))
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(m) for m in matrices])].astype(np.int32), inner)


def _triangle(batch: pa.RecordBatch, row: int) -> dict:
    """One block as NumPy arrays, for the steps to add to."""
    dev, origin, fitted, incremental = (c.to_numpy(zero_copy_only=False) for c in batch["cells"][row].values.flatten())
    key, first, count, valuation, phi = (batch[c][row].as_py() for c in ("_key", "_first", "_count", "valuation_idx", "phi"))
    return {
        "key": key, "replicates": np.arange(first, first + count), "valuation": valuation, "phi": np.nan if phi is None else phi,
        "dev": dev, "origin": origin, "origins": np.unique(origin), "fitted": fitted, "pool": batch["pool"][row].values.to_numpy(zero_copy_only=False),
        "latest": np.bincount(np.unique(origin, return_inverse=True)[1], np.nan_to_num(incremental)),
    }


@dataclass(frozen=True)
class Simulation:
    """Triangles with the steps to simulate them, which run together when results are read."""

    blocks: DataFrame
    by: list[str]
    steps: tuple[Callable[[dict], dict], ...] = ()

    def then(self, step: Callable[[dict], dict]) -> Simulation:
        return replace(self, steps=(*self.steps, step))

    def lists(self, names: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
        """``by, also, _first, origin_idx, latest`` and the matrices ``names`` as lists of lists, a row per block."""
        steps, kept = self.steps, [*self.by, *also, "_first"]
        schema = StructType([self.blocks.schema[c] for c in kept]).add("origin_idx", ArrayType(IntegerType())).add("latest", ArrayType(DoubleType()))
        for name in names:
            schema = schema.add(name, ArrayType(ArrayType(DoubleType())))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    part, done = batch.slice(start, ROWS), []
                    for row in range(len(part)):
                        x, found = _triangle(part, row), []
                        at_once = max(1, PSEUDO_CELLS_AT_ONCE // len(x["dev"]))
                        for first in range(0, len(x["replicates"]), at_once):
                            some = x | {"replicates": x["replicates"][first : first + at_once]}
                            for step in steps:
                                some |= step(some)
                            found.append([some[name] for name in names])
                        done.append(x | {name: np.concatenate(m, axis=1) for name, m in zip(names, zip(*found))})
                    origins, latest = pa.array([x["origins"] for x in done], pa.list_(pa.int32())), pa.array([x["latest"] for x in done], pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], origins, latest, *[_lists([x[n] for x in done]) for n in names]], schema.names)

        return self.blocks.mapInArrow(run, schema)

    def rows(self, names: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
        """``by, also, replicate, origin_idx, latest`` and the values ``names``, a row per replicate and origin."""
        keys = [*self.by, *also, "_first"]
        origins = self.lists(names, also).select(*keys, F.inline(F.arrays_zip("origin_idx", "latest", *names)))
        rows = origins.select(*keys, "origin_idx", "latest", F.posexplode(F.arrays_zip(*names)).alias("_at", "x"))
        return rows.select(*keys[:-1], (F.col("_first") + F.col("_at")).alias("replicate"), "origin_idx", "latest", "x.*")


def resampled_triangles(residuals: DataFrame, segments: DataFrame, by: str | Sequence[str]) -> Simulation:
    """Pseudo incremental triangles, one per segment and replicate, for :func:`project_replicates`."""
    by = as_list(by)
    return Simulation(_triangle_blocks(residuals, segments, by), by).then(
        lambda x: {"pseudo": resampled(x["key"], x["replicates"], x["origin"], x["dev"], x["fitted"], x["pool"])}
    )


def resample_triangles(residuals: DataFrame, segments: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """The pseudo increments of :func:`resampled_triangles` as rows.

    Returns ``by, replicate, origin_idx, dev, fitted, pseudo_incremental`` plus ``incremental``
    (the actual increment) and ``valuation_idx``.
    """
    by = as_list(by)
    blocks = resampled_triangles(residuals, segments, by).lists(["pseudo"], ["valuation_idx", "cells"])
    cells = blocks.select(*by, "_first", "valuation_idx", F.explode(F.arrays_zip("cells", "pseudo")).alias("x"))
    rows = cells.select(*by, "_first", "valuation_idx", "x.cells.*", F.posexplode("x.pseudo").alias("_at", "pseudo_incremental"))
    pseudo = F.when(F.col("fitted").isNotNull(), F.col("pseudo_incremental")).alias("pseudo_incremental")
    return rows.select(*by, (F.col("_first") + F.col("_at")).alias("replicate"), "origin_idx", "dev", "fitted", pseudo, "incremental", "valuation_idx")


def project_replicates(pseudo: Simulation, next_period: bool = False) -> Simulation:
    """Refit every pseudo triangle and project its future means.

    The factors of every replicate are re-estimated from its pseudo triangle and applied to
    its own latest diagonal.  With ``next_period`` only the first future period of every
    origin is projected.  Adds, per origin and replicate, ``pseudo_latest``, ``mean_ibnr``,
    ``positive`` and ``negative`` (sums of the positive projected increments and of the
    magnitudes of the negative ones).
    """
    names = ("pseudo_latest", "mean_ibnr", "positive", "negative")
    return pseudo.then(lambda x: dict(zip(names, projected(x["pseudo"], x["origin"], x["dev"], x["valuation"], next_period))))


def add_process_noise(projections: Simulation) -> Simulation:
    """Add ``ibnr``, over-dispersed Poisson draws around the projected means."""
    return projections.then(lambda x: {"ibnr": with_noise(x["key"], x["replicates"], x["origins"], x["positive"], x["negative"], x["phi"])})


def bootstrap_reserves(
    tri: DataFrame,
    by: str | Sequence[str] = "statutory_class",
    replicates: int | Column = 999,
    seed: int | Column = 0,
    process: str = "od_pois",
    model: dict[str, DataFrame] | None = None,
    next_period: bool = False,
    packed: Sequence[str] = (),
) -> DataFrame:
    """Simulated IBNR per segment, replicate and origin.

    ``process='none'`` skips the process noise and reports the projected means.  With
    ``next_period``, ``ibnr`` holds only the payments of the period after the valuation.
    Segments whose bootstrap is undefined (``dof <= 0`` or an empty pool) get their
    rows with a NULL ``ibnr``.  Returns ``by, replicate, origin_idx, latest, ibnr``, or
    packed samples for many segments: ``by, origin_idx, latest`` and the lists named in
    ``packed``, which are ``totals`` per replicate and ``ibnr`` per origin and replicate.
    """
    by = as_list(by)
    if process not in ("od_pois", "none"):
        raise ValueError("process must be 'od_pois' or 'none'")
    model = model or fit(tri, by)
    segments = bootstrap_segments(model["residuals"], model["dispersion"], by, replicates, seed)
    simulated = project_replicates(resampled_triangles(model["residuals"], segments, by), next_period)
    simulated = add_process_noise(simulated) if process == "od_pois" else simulated.then(lambda x: {"ibnr": x["mean_ibnr"]})

    undefined = join_keys(
        model["ladder"].select(*by, "origin_idx", "latest"),
        segments.select(*by),
        by,
        "left_anti",
    )
    if packed:
        origins = F.sort_array(F.collect_list(F.struct(F.col("origin_idx").cast("int").alias("origin_idx"), F.col("latest").cast("double").alias("latest"))))
        without = undefined.groupBy(*by).agg(origins.alias("o"))
        blocks = simulated.then(lambda x: {"totals": x["ibnr"].sum(axis=0, keepdims=True)}).lists(packed)
        without = without.select(*by, "o.origin_idx", "o.latest", *[F.lit(None).cast(blocks.schema[c].dataType).alias(c) for c in packed])
        samples = blocks.drop("_first").unionByName(without)
        return samples.withColumn("totals", F.col("totals")[0]) if "totals" in packed else samples
    counts = model["dispersion"].select(*by, _lit(replicates).cast("int").alias("_n_replicates"))
    undefined = join_keys(undefined, counts, by).select(
        *by,
        F.explode(F.sequence(F.lit(1), F.col("_n_replicates"))).alias("replicate"),
        "origin_idx",
        "latest",
        F.lit(None).cast("double").alias("ibnr"),
    )
    return simulated.rows(["ibnr"]).unionByName(undefined)
