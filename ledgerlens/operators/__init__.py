"""Relational building blocks composed by the jobs in ``ledgerlens.plans``."""

from ledgerlens.operators.dedup import first_per_key
from ledgerlens.operators.latest import add_latest
from ledgerlens.operators.quantile import exact_quantiles
from ledgerlens.operators.rolling import (
    TrailingFeature,
    add_trailing_count,
    add_trailing_features,
    add_trailing_sum,
)
from ledgerlens.operators.topk import top_n_joined

__all__ = [
    "TrailingFeature",
    "add_latest",
    "add_trailing_count",
    "add_trailing_features",
    "add_trailing_sum",
    "exact_quantiles",
    "first_per_key",
    "top_n_joined",
]
