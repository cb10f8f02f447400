"""Registry of the DuckDB reference SQL kept beside the jobs.

Every ``<NAME>_SQL`` constant of a ``colcensus.plans`` module states the result
of the job function ``<name>`` of that module over the base tables registered
as DuckDB views under their names.
"""

from __future__ import annotations

import importlib

PLAN_MODULES = (
    "colcensus.plans.upload_jobs",
    "colcensus.plans.word_jobs",
    "colcensus.plans.device_jobs",
    "colcensus.plans.job_tracking",
    "colcensus.plans.web_jobs",
)


def reference_sql() -> dict:
    """``{job name: (module name, SQL)}`` for every job with reference SQL."""
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    found[name] = (mod_name, value)
    return found


def reference_sql_texts() -> dict:
    """``{job name: SQL}``."""
    return {name: sql for name, (_, sql) in reference_sql().items()}
