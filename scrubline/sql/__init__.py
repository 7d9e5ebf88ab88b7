"""Reference SQL, one ``.sql`` file per query, stating what the query returns.

The statements are written for DuckDB over views named as the stored
tables (``dac_records``, ``dbda_records``, ``uploads``, ``package_offers``)
and serve as independent checks of the Spark queries of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
