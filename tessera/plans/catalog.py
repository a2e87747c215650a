"""Names of the table-bound batch jobs, for the command line."""

from __future__ import annotations

from tessera.plans import citations, events, ledger, patent_citations, patents, prose, routes, search, urls

_MODULES = [citations, patent_citations, patents, ledger, search, events, urls, prose, routes]


def jobs() -> dict:
    """Every public ``(spark, data_dir) -> DataFrame`` job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
