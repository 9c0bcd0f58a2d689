"""Process runs. A run is one delivery (a file or a request) processed under one setting.

A runs DataFrame has ``delivery_id``, ``settings_id``, ``client_id``, ``tool_id``, ``dest_file_id``,
``file_name`` (the output file name) and ``delivered_at``. Delivery content is read twice: once to
validate all runs and once to clean those that passed. This is cheaper than persisting every parsed
record until its file has a verdict. The content is shuffled at most three times: once per read, and
once to repartition deliveries for validation, which is skipped for short stored texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    octet_length,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from ledgersieve.functions.text import tab_separated
from ledgersieve.operators.chunks import RECORDS_PER_CHUNK, explode_records
from ledgersieve.operators.cleaning import (
    bind_recipes,
    apply_recipes,
    get_output_columns,
)
from ledgersieve.operators.skew import prepare_for_broadcast, hash_join, lookup_join
from ledgersieve.operators.staging import with_columns_evaluated_once, stage
from ledgersieve.operators.validation import (
    bind_checks_and_steps,
    aggregate_file_violations,
    with_verdicts,
)
from ledgersieve.plans.feeds import Configuration
from ledgersieve.plans.rulebook import Rulebook, make_column_locator
from ledgersieve.session import get_shuffle_partitions
from ledgersieve.sources.delimited import read_chunks

RUN_KEYS = ["delivery_id", "settings_id"]
RESULT_KEYS = ["client_id", "tool_id", "file_name"]

# Texts up to this size are cheap to process in one task, so repartitioning their chunks gains nothing.
SHORT_TEXT_BYTES = 1 << 20

# True if a chunk holds an entire delivery with no duplicate keys. Distinct hashes imply distinct keys.
_HAS_DISTINCT_KEYS = f"""
    chunk_no = 0 AND size(records) < {RECORDS_PER_CHUNK} AND size(records) = size(array_distinct(
        transform(records, cells -> xxhash64(transform(key_positions, position -> get(cells, position))))))"""

# Reads the content of runs, returning the input columns plus ``header``, ``fault``, ``chunk_no``
# and ``records``. The second argument controls whether chunks are repartitioned across tasks.
ChunkReader = Callable[[DataFrame, bool], DataFrame]


def _locate_through_mapping(dest_column: Column) -> Column:
    """Return the header position of a destination column's source, so mapping never has to move values."""
    return make_column_locator("header")(
        get("source_columns", make_column_locator("dest_columns")(dest_column))
    )


def join_content(
    runs: DataFrame, content: DataFrame, hashed: bool = False
) -> DataFrame:
    """Join runs to their delivery content, partitioned by ``delivery_id``.

    Small runs tables are broadcast. Otherwise, if the ids alone can be broadcast, they filter the content before
    the shuffle. With ``hashed``, a shuffle hash join avoids sorting the content and at most the ids are broadcast.
    """
    runs, can_broadcast = prepare_for_broadcast(runs)
    if can_broadcast and not hashed:
        joined = content.join(broadcast(runs), "delivery_id")
        return joined.repartition(
            get_shuffle_partitions(runs.sparkSession), "delivery_id"
        )
    delivery_ids, can_broadcast = prepare_for_broadcast(runs.select("delivery_id"))
    filtered_content = (
        content.join(broadcast(delivery_ids), "delivery_id", "left_semi")
        if can_broadcast
        else content
    )
    return (
        hash_join(filtered_content, runs, "delivery_id")
        if hashed
        else filtered_content.join(runs.hint("merge"), "delivery_id")
    )


def read_distributed_chunks(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Read each run's ``file_text`` into chunks distributed across tasks; see ``read_chunks``.

    The join already partitions the texts, so only long ones are shuffled again, using separate scans for long
    and short texts. The split is skipped when a Python UDF fetches the texts, since a file may change between scans.
    """
    files = join_content(runs, texts, hashed=True)
    if "EvalPython" in texts._jdf.queryExecution().optimizedPlan().toString():
        return read_chunks(files)
    is_long = zeroifnull(octet_length("file_text")) > SHORT_TEXT_BYTES
    return read_chunks(files.where(is_long)).union(
        read_chunks(files.where(~is_long), spread=False)
    )


def with_feed_config(runs: DataFrame, config: Configuration) -> DataFrame:
    """Add the ruleset and mapping for each run's setting. Both are null if the setting is unusable."""
    return stage(
        lookup_join(
            runs,
            config.usable_feeds(),
            ["settings_id"],
            "left",
            spread_by="delivery_id",
        )
    )


def validate_runs(
    runs: DataFrame,
    chunk_reader: ChunkReader,
    rulebook: Rulebook,
    has_unique_deliveries: bool = False,
) -> DataFrame:
    """Validate runs that have their feed config attached. Errors in one run never affect another.

    Adds ``outcome`` (``bad_config``, ``unreadable``, ``invalid``, ``rule_failed`` or ``processed``),
    ``status``, ``response``, ``violations``, ``fault`` and ``rows_written``.

    Set ``has_unique_deliveries`` only if there are no duplicate runs or deliveries. A single-chunk run then
    has all its keys in that chunk, so they are shuffled and counted only if they may contain duplicates.
    """
    bound_columns = bind_checks_and_steps(_locate_through_mapping)
    chunks = rulebook.attach(chunk_reader(runs.where("ruleset_id IS NOT NULL"), True))
    chunks = with_columns_evaluated_once(chunks, **bound_columns)
    if has_unique_deliveries:
        chunks = with_columns_evaluated_once(
            chunks,
            key_positions=expr(f"IF({_HAS_DISTINCT_KEYS}, array(), key_positions)"),
        )
    records = explode_records(chunks, [*RUN_KEYS, "fault", *bound_columns])
    file_violations = aggregate_file_violations(
        records, [*RUN_KEYS, "fault"], rulebook.first_failing_step()
    )

    precheck_outcome = expr(
        "CASE WHEN ruleset_id IS NULL THEN 'bad_config' WHEN fault IS NOT NULL THEN 'unreadable' END"
    )
    return with_verdicts(
        runs.join(file_violations, RUN_KEYS, "left"), rulebook, precheck_outcome
    ).selectExpr(
        "* EXCEPT (row_count)",
        "IF(outcome = 'processed', row_count, 0) AS rows_written",
    )


def get_processed_runs(verdicts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return the runs that passed validation, with their output columns after cleaning as ``result_columns``."""
    processed_runs = rulebook.attach(verdicts.where("outcome = 'processed'"))
    return processed_runs.select(
        *verdicts.columns, get_output_columns("dest_columns").alias("result_columns")
    )


def clean_chunks(
    processed_runs: DataFrame, chunk_reader: ChunkReader, rulebook: Rulebook
) -> DataFrame:
    """Apply all cleaning steps to the content of processed runs. Each record has one cell per result column.

    A delivery's chunks stay consecutive within one partition, ready to be written.
    """
    is_unchanged = isnull(
        assert_true(
            isnull("fault"), expr("file_name || ' changed after it was checked'")
        )
    )
    runs = processed_runs.drop("fault", "violations", "response")
    # Only a broadcast join preserves chunk partitioning; otherwise attach the rulebook before reading.
    chunks = (
        rulebook.attach(chunk_reader(runs, False))
        if rulebook.is_local
        else chunk_reader(rulebook.attach(runs), False)
    )
    chunks = chunks.where(is_unchanged)
    bound_chunks = with_columns_evaluated_once(
        chunks, outputs=bind_recipes("result_columns", _locate_through_mapping)
    )
    cleaned_records = transform(
        "records", lambda cells: apply_recipes(rulebook, "outputs", cells)
    )
    return with_columns_evaluated_once(bound_chunks, records=cleaned_records).select(
        "delivery_id", *RESULT_KEYS, "result_columns", "chunk_no", "records"
    )


def format_tsv_lines(chunks: DataFrame) -> DataFrame:
    """Format cleaned chunks as TSV, with one row per ``line`` and the header at ``line_no`` 0."""
    header = when(
        expr("coalesce(chunk_no, 0) = 0"), tab_separated(col("result_columns"))
    )
    lines = concat(
        array(header), coalesce(transform("records", tab_separated), array())
    )
    return (
        chunks.select(
            "delivery_id",
            *RESULT_KEYS,
            "chunk_no",
            posexplode(lines).alias("offset", "line"),
        )
        .where("line IS NOT NULL")
        .selectExpr(
            "delivery_id",
            *RESULT_KEYS,
            f"coalesce(chunk_no, 0) * {RECORDS_PER_CHUNK}L + offset AS line_no",
            "line",
        )
    )
