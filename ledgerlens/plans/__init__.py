"""Query plans: DataFrame-to-DataFrame jobs of each domain.

Some queries also ship an independent SQL statement (a ``.sql`` file beside
the module) that states the same result for DuckDB over the same tables; the
test suite compares the Spark plan with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL file ``name`` (without ``.sql``) stored beside the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
