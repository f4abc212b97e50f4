"""The batch jobs: one function per output table or report.

Each ``*_job(spark, source_dir, ...)`` reads the raw export under
``source_dir`` and returns a DataFrame; jobs whose output is a stored table
write it first and return it read back. The core logic of every job is a
plain DataFrame transform in the same module, so pipelines can compose the
transforms over bronze or silver tables instead of raw files.

Reference SQL for DuckDB lives beside the modules as ``<query>.sql`` (in
``forumflow.streaming`` and ``forumflow.sources`` for the jobs kept there);
the test suite runs it over the same Parquet files and compares results.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("forumflow.plans", "forumflow.streaming", "forumflow.sources")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns."""
    for package in _SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name}")
