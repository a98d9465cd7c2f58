"""Regression accuracy as one aggregation: n, R² and RMSE.

R² is ``1 - SSE / SST`` with SST the squared deviations of the label about the mean
of the scored rows. It may be negative; it is null when SST is 0 or there are no
rows. It is not the squared correlation (``regr_r2``), which ignores bias.
RMSE is ``sqrt(SSE / n)``. Both come from one pass with a map-side combine;
``var_pop`` keeps the SST numerically stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sse(label: str, prediction: str | Column) -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sum(F.pow(F.col(label) - p, 2))


def metric_columns(label: str = "totalFare", prediction: str | Column = "prediction") -> list[Column]:
    n = F.count(F.lit(1))
    sse = _sse(label, prediction)
    sst = F.var_pop(F.col(label)) * n
    r2 = F.when(sst != 0, F.lit(1.0) - sse / sst)
    rmse = F.when(n > 0, F.sqrt(sse / n))
    return [n.alias("n"), r2.alias("r2"), rmse.alias("rmse")]


def regression_metrics(df: DataFrame, label: str = "totalFare", prediction: str | Column = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``r2`` and ``rmse``, overall or per group of ``by``."""
    cols = metric_columns(label, prediction)
    if by:
        return df.groupBy(*by).agg(*cols)
    return df.agg(*cols)


def metrics_row(df: DataFrame, label: str = "totalFare", prediction: str | Column = "prediction") -> tuple[int, float | None, float | None]:
    """The metrics of ``df`` as Python values (one small aggregate row)."""
    r = regression_metrics(df, label, prediction).first()
    return int(r["n"]), r["r2"], r["rmse"]
