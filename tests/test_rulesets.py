"""Tests for the ruleset model, its JSON serialization and custom rules."""

import json

import pytest
from pyspark.sql.functions import length, reverse

from ledgersieve.functions.rules import BUILT_IN_RULES, Rule
from ledgersieve.jobs.staged import apply_ruleset
from ledgersieve.operators.staging import create_local_table
from ledgersieve.plans import catalogue
from ledgersieve.plans.ruleset import Ruleset
from ledgersieve.queries.configuration import compile_rulesets
from ledgersieve.queries.inbox import deliver_clean_extracts
from ledgersieve.queries.staged import apply_regex_rules, apply_rulesets
from ledgersieve.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    expected_rows,
    get_workspace_args,
    read_stored_lines,
    write_tables,
)


def steps(*column_rules, **extra_config):
    return {
        "transform_rules": [
            {"column": column, "rules": [rule]} for column, rule in column_rules
        ]
    } | extra_config


def test_unknown_rules_and_types_are_rejected():
    with pytest.raises(ValueError, match="no_such_rule"):
        Ruleset.from_config(steps(("a", "no_such_rule")))
    with pytest.raises(ValueError, match="text"):
        Ruleset.from_config('{"validation_rules": [{"column": "a", "type": "Text"}]}')


def test_step_on_removed_column_is_invalid():
    assert (
        Ruleset.from_config(steps(("a", "remove_column"), ("a", "empty_to_zero")))
        .trace()
        .broken_step
        == 2
    )


def test_date_split_uses_prior_step_output_and_recreates_removed_column(
    spark, workspace
):
    config = steps(
        ("month", "remove_column"),
        ("date", "remove_leading_zero"),
        ("date", "split_column_date"),
        ("date", "change_date_format"),
        ("month", "add_leading_zeros"),
    )
    columns = ["month", "year", "date"]
    input_df = spark.sql(
        "SELECT 1L row_id, 'f' source_file, 'm' month, 'y' year, '01/05/2024' date"
    )
    clean_df = apply_ruleset(
        input_df, columns, Ruleset.from_config(config), workspace, "dates"
    )
    assert clean_df.columns[2:] == ["year", "date", "month", "day"]
    assert_same_rows(clean_df, [(1, "f", "2024", "2024-01-05", "0000000001", "05")])


def test_custom_rules_with_special_column_names_and_deduplication(spark, workspace):
    column = "G/L Acc.`Text`"
    rule = Rule("mirror", reverse, accepts=lambda text: length(text) < 4)
    ruleset = Ruleset.from_config(
        steps((column, "mirror"), remove_duplicates=True),
        BUILT_IN_RULES | {"mirror": rule},
    )
    cells = [
        ("good", "abc"),
        ("good", None),
        ("good", "abc"),
        ("bad", "abc"),
        ("bad", "abcd"),
    ]
    rows = [
        {"row_id": index, "source_file": file, "cell": cell}
        for index, (file, cell) in enumerate(cells)
    ]
    df = create_local_table(
        spark, rows, "row_id bigint, source_file string, cell string"
    ).withColumnRenamed("cell", column)

    assert_same_rows(
        apply_ruleset(df, [column], ruleset, workspace, "own"),
        [(0, "good", "cba"), (1, "good", None)],
    )
    rejected_df = (
        workspace.table("own_status")
        .read()
        .where("status = 400")
        .select("source_file", "response")
    )
    assert_same_rows(
        rejected_df, [("bad", f"Unable to apply the rule mirror on column {column}")]
    )


def test_exported_json_round_trips_to_stored_ruleset(spark, odd_dir, workspace):
    compile_rulesets(spark, odd_dir, **get_workspace_args(workspace))
    rulesets_df, codes_df = read_tables(spark, odd_dir, "rulesets", "master_codes")
    rules_by_id = catalogue.load_rules(codes_df)
    valid_rows = (
        catalogue.get_valid_rulesets(rulesets_df, codes_df).toArrow().to_pylist()
    )
    stored = {
        row["ruleset_id"]: catalogue.row_to_ruleset(row, rules_by_id)
        for row in valid_rows
    }
    rules_by_name = {rule.name: rule for rule in rules_by_id.values()}

    def summarize(ruleset):
        return (
            ruleset.unique_columns,
            ruleset.validations,
            [(step.column, step.rule.name) for step in ruleset.steps],
        )

    configs = {
        config["ruleset_id"]: config
        for config in map(json.loads, read_stored_lines(workspace, "ruleset_configs"))
    }
    assert all(
        summarize(Ruleset.from_config(configs[key], rules_by_name))
        == summarize(ruleset)
        for key, ruleset in stored.items()
    )
    reported_df = (
        workspace.table("ruleset_problems").read().select("subject_id").distinct()
    )
    assert_same_rows(
        reported_df, [(ruleset_id,) for ruleset_id in configs.keys() - stored.keys()]
    )


def test_rules_with_invalid_or_missing_regex_are_reported(spark, odd_dir, workspace):
    apply_regex_rules(spark, odd_dir, **get_workspace_args(workspace))
    assert_same_rows(
        workspace.table("broken_rules").read().select("rule_name"),
        [("broken",), ("blank",), ("missing",)],
    )


def test_many_unused_rulesets_and_rules_do_not_affect_results(
    spark, odd_rows, odd_dir, tmp_path
):
    rulesets = [
        {"ruleset_id": 1_000 + n, "uniq_flds": "account"} for n in range(20_001)
    ] + odd_rows["rulesets"]
    unused_rules = [
        {"code_id": 10**6 + n, "kind": "rule", "code_name": "unused"}
        for n in range(catalogue.MAX_RULES)
    ]
    overrides = {
        "rulesets": rulesets,
        "master_codes": unused_rules + odd_rows["master_codes"],
    }
    data_dir = write_tables(tmp_path, **odd_rows | overrides)
    for query in (apply_rulesets, deliver_clean_extracts):
        assert_same_rows(query(spark, data_dir), expected_rows(query.__name__, odd_dir))
