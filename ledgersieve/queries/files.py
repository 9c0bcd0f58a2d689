"""Entry points for processing delimited files of any size without stored configuration.

``ruleset`` is the path to a local JSON file. If omitted, the built-in general ledger ruleset is used.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.jobs import plain_files
from ledgersieve.plans.fixed_rulesets import GL_BALANCES
from ledgersieve.plans.ruleset import Ruleset
from ledgersieve.sinks.workspace import Workspace
from ledgersieve.sources.delimited import DEFAULT_SEPARATOR
from ledgersieve.sources.large_files import read_large_files


def _load_ruleset(path: str | None) -> Ruleset:
    return (
        Ruleset.from_config(Path(path).read_text(encoding="utf-8"))
        if path
        else GL_BALANCES
    )


def transform_files(
    spark: SparkSession,
    path: str,
    *,
    ruleset: str | None = None,
    separator: str = DEFAULT_SEPARATOR,
    columns: Sequence[str] = (),
    workspace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate and clean delimited files from a directory or glob, and return each file's status and messages."""
    source = read_large_files(spark, path, separator)
    run_workspace = Workspace(spark, workspace, run_id)
    return plain_files.transform_files(
        source, _load_ruleset(ruleset), run_workspace, columns
    ).verdicts


def transform_file(
    spark: SparkSession,
    path: str,
    *,
    result_path: str,
    ruleset: str | None = None,
    separator: str = DEFAULT_SEPARATOR,
    workspace: str | None = None,
) -> DataFrame:
    """Validate and clean one delimited file, write it to ``result_path``, and return its status and messages."""
    source = read_large_files(spark, path, separator)
    run_workspace = Workspace(spark, workspace)
    return plain_files.transform_file(
        source, _load_ruleset(ruleset), run_workspace, result_path
    ).verdicts
