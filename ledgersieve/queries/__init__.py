"""Entry points: each job and report is a function that takes a SparkSession and a data directory.

The data directory holds the input tables as ``<name>.parquet``. Functions that write take a ``workspace``
directory, which defaults to a new directory under ``spark.checkpoint.dir``. Each call starts a new run,
unless ``run_id`` identifies an earlier run of the same job to resume.

Queries expressible in SQL have a DuckDB equivalent in ``sql/<name>.sql``, and the tests compare the results.
"""

from importlib import resources

_SQL = resources.files(__name__) / "sql"


def sql_statements() -> dict[str, str]:
    """Return the available DuckDB statements by query name. Each reads views named after the input tables."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sorted(_SQL.iterdir(), key=lambda path: path.name)
        if path.name.endswith(".sql")
    }
