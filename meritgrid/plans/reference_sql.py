"""Reference SQL for the rating jobs.

Each ``<job>.sql`` file beside this module (and beside the ingest jobs)
states, in plain SQL over the raw
tables (registered as views under their table names), what the job of the
same name returns for the default year. The SQL is written independently of
the Spark code and serves as its test oracle.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    found = {}
    for package in (__package__, "meritgrid.sources"):
        folder = resources.files(package)
        found.update({entry.name[:-4]: entry.read_text()
                      for entry in folder.iterdir() if entry.name.endswith(".sql")})
    return found
