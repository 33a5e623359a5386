"""SQL statements (DuckDB dialect) of what some queries return, used as tests.

Each statement reads the tables as views named after them. They are kept only
where SQL can state the result independently of the Spark implementation.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out


ORACLES = _load()
