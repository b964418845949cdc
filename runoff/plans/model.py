"""Fitted chain-ladder tables kept for reuse within a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runoff.operators import chain_ladder as cl
from runoff.session import materialize


def fit_and_keep(tri: DataFrame, by: list[str]) -> dict[str, DataFrame]:
    """Fit the chain ladder and write the residuals once.

    The bootstrap reads the residuals (past cells with their fitted values) several
    times; reading a written copy keeps its plan short and a lost executor cheap.
    The dispersion is derived from the written residuals; factors and ladder are
    small aggregates of the (already written) triangle.
    """
    model = cl.fit(tri, by)
    residuals = materialize(model["residuals"])
    return {**model, "residuals": residuals, "dispersion": cl.dispersion(residuals, by)}
