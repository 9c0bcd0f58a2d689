"""Input loaders shared by the entry points."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.skew import ensure_min_parallelism
from ledgersieve.operators.staged_files import StagedFiles
from ledgersieve.plans.rulebook import Rulebook
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.tables import FX_COLUMNS, LEDGER_COLUMNS, read_table


def ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged ledger rows with enough partitions for compute-heavy processing."""
    return ensure_min_parallelism(read_table(spark, data_dir, "ledger_rows"), "row_id")


def fx_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged exchange-rate rows with enough partitions for compute-heavy processing."""
    return ensure_min_parallelism(read_table(spark, data_dir, "fx_rows"), "row_id")


def load_ledger_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> StagedFiles:
    """Load the staged ledger files with the stored rulesets, including any edits saved in ``workspace``."""
    rulebook = Rulebook.load(
        *CurrentTables(spark, data_dir, workspace).read("rulesets", "master_codes")
    )
    return StagedFiles(ledger_rows(spark, data_dir), LEDGER_COLUMNS, rulebook)


def load_staged_layouts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> dict[str, StagedFiles]:
    """Load the staged ledger and exchange-rate files, keyed by layout name."""
    ledger = load_ledger_files(spark, data_dir, workspace)
    return {
        "ledger": ledger,
        "fx": StagedFiles(
            read_table(spark, data_dir, "fx_rows"), FX_COLUMNS, ledger.rulebook
        ),
    }
