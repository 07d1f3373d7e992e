"""DuckDB statements that state what some jobs return, used to test them.

The SQL files sit beside the operator modules in ``fleetscope/operators/sql``,
one per query, named for the query.  Parameters in the text (``{as_of}``,
``{start}``) are filled with the jobs' defaults.
"""

from __future__ import annotations

import os
import re

from fleetscope.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "operators", "sql")


INCLUDE = re.compile(r"\{sql:(\w+)\}")


def reference_sql() -> dict[str, str]:
    """Map of query name to DuckDB SQL, with the jobs' default parameters substituted.

    ``{sql:NAME}`` in a file stands for the text of ``NAME.sql``, so a report
    built from other queries states them once.
    """
    if not os.path.isdir(SQL_DIR):
        return {}
    raw = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                raw[f[:-4]] = fh.read()

    def expand(text: str) -> str:
        return INCLUDE.sub(lambda m: expand(raw[m.group(1)]).strip().rstrip(";"), text)

    return {
        name: expand(text).replace("{as_of}", jobs.DEFAULT_AS_OF)
        for name, text in raw.items()
    }
