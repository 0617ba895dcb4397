"""Catalogue of the named jobs: every public ``(spark, data_dir, ...)`` function in ``kirana.plans``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from kirana.plans import (catalog, categories, changes, customers, insights, market, models, orders, outlook, privacy,
                          refresh, repair, restatement, sketches, stock, streams, toolkit)

_MODULES = (orders, insights, customers, catalog, categories, market, changes, refresh, repair, restatement, stock, privacy,
            streams, sketches, models, outlook, toolkit)
#: Jobs whose function name differs from the job name.
_RENAMED = {"price_tier_products": "price_tier", "strip_price_marks": "strip_currency",
            "parse_scraped_prices": "to_numeric", "add_quantity": "add_constant",
            "listing_total_amount": "derive_total_amount",
            "listing_popularity": "derive_popularity"}


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "data_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def all_jobs() -> dict[str, Callable]:
    """Job name -> function, for every job defined in the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[_RENAMED.get(name, name)] = fn
    return dict(sorted(found.items()))
