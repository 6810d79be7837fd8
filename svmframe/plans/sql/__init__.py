"""Expected-result SQL (DuckDB dialect) stating what the jobs in ``plans.jobs`` return; used by the tests.

Each ``<query>.sql`` file beside this module is a SELECT over tables registered as views
under their own names (``url_vectors``, ``predictions``, ...).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_sql() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = sql(fn[:-4])
    return out
