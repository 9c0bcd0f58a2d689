"""Tests for inexact queries: approximations against error bounds, and models against held-out rows."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from random import Random
from statistics import mean

import pytest

from ledgersieve.queries import defaults, ledger, models, run_log
from tests.brute_force import group_by
from tests.brute_force.cells import parse_timestamp
from tests.brute_force.deliveries import get_primary_settings_by_file
from tests.brute_force.ledger import amounts, normalize_code, currency
from tests.support import plain_tables, collect_rows, write_tables


@pytest.fixture(params=["odd", pytest.param("large", marks=pytest.mark.slow)])
def data_dir(request, odd_dir, large_dir):
    return odd_dir if request.param == "odd" else large_dir


def get_most_common_label(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))[0]


def test_approx_distinct_accounts_within_five_percent(spark, data_dir):
    groups = {}
    for row in plain_tables(data_dir).ledger_rows:
        account = (
            row.client_id,
            normalize_code(row.companycode),
            normalize_code(row.account),
            normalize_code(row.profitcenter),
        )
        for key in (
            (row.dest_file_id, row.received_at.date().replace(day=1)),
            (row.dest_file_id, None),
            (None, None),
        ):
            groups.setdefault(key, []).append(account)
    actual = collect_rows(ledger.approx_distinct_accounts(spark, data_dir))
    assert len(actual) == len(groups)
    for file_type, month, row_count, estimate in actual:
        accounts = groups[file_type, month]
        assert row_count == len(accounts)
        assert estimate == pytest.approx(len(set(accounts)), rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = group_by(
        plain_tables(data_dir).ledger_rows,
        lambda row: (row.dest_file_id, currency(row)),
    )
    groups = {
        key: values for key, rows in groups.items() if (values := sorted(amounts(rows)))
    }
    actual = collect_rows(ledger.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for file_type, currency_code, count, min_amount, max_amount, *quantiles in actual:
        values = groups[file_type, currency_code]
        assert (count, min_amount, max_amount) == (len(values), values[0], values[-1])
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_activity_event_json_matches_run_log(spark, odd_dir):
    tables = plain_tables(odd_dir)
    short_codes = {
        (code.kind, code.code_id): code.short_code for code in tables.master_codes
    }
    clients = {client.client_id: client.client_short for client in tables.erp_clients}
    events = {
        row[0]: row[1:] for row in collect_rows(run_log.activity_events(spark, odd_dir))
    }
    copied_columns = "settings_id user_id status exec_method exec_type p_timestamp rec_file_name trans_file_name".split()
    assert len(events) == len(tables.run_log)
    for row in tables.run_log:
        started_at = parse_timestamp(row.p_timestamp)
        derived_fields = {
            "client_id": clients.get(row.client_id),
            "dest_file": short_codes.get(("file_type", row.dest_file_id)),
            "dest_tool": short_codes.get(("tool", row.tool_id)),
            "pid": started_at
            and (started_at - datetime(1970, 1, 1)) // timedelta(seconds=1),
        }
        expected_payload = (
            derived_fields
            | {name: getattr(row, name) for name in copied_columns}
            | {
                "message": row.response,
                "activity": "ETL Process",
            }
        )
        assert events[row.etl_id][:-1] == tuple(derived_fields.values())
        assert json.loads(events[row.etl_id][-1]) == {
            name: value for name, value in expected_payload.items() if value is not None
        }


def test_mapping_suggestions_meet_lookup_baseline_and_generalize_to_unseen_names(
    spark, large_dir
):
    rows = [
        row
        for row in plain_tables(large_dir).column_mappings
        if row.source_column != "[BLANK]"
    ]
    train_rows = [
        row for row in rows if row.entry_date < defaults.LEARN_MAPPINGS_BEFORE
    ]
    test_rows = [
        row for row in rows if row.entry_date >= defaults.LEARN_MAPPINGS_BEFORE
    ]
    lookup = {
        name: get_most_common_label(row.dest_column for row in mappings)
        for name, mappings in group_by(train_rows, lambda r: r.source_column).items()
    }
    fallback = get_most_common_label(row.dest_column for row in train_rows)
    predictions = {
        row[0]: row[2:]
        for row in collect_rows(models.suggest_column_mappings(spark, large_dir))
    }

    assert predictions.keys() == {row.detail_id for row in test_rows}
    assert all(0 <= confidence <= 1 for _, confidence in predictions.values())
    accuracy = mean(
        predictions[row.detail_id][0] == row.dest_column for row in test_rows
    )
    assert accuracy >= mean(
        lookup.get(row.source_column, fallback) == row.dest_column for row in test_rows
    )
    assert (
        mean(
            predictions[row.detail_id][0] == row.dest_column
            for row in test_rows
            if row.source_column not in lookup
        )
        > 0.7
    )


def test_file_type_classifier_meets_accuracy_threshold(spark, sample_dir):
    tables = plain_tables(sample_dir)
    labels = {
        file_id: setting.dest_file_id
        for file_id, setting in get_primary_settings_by_file(tables).items()
    }
    files = [file for file in tables.inbox_files if file.is_regular and file.file_text]
    test_files = [
        f
        for f in files
        if f.file_id not in labels or f.modified_at >= defaults.LEARN_FILE_TYPES_BEFORE
    ]
    predictions = collect_rows(models.classify_file_types(spark, sample_dir))

    assert sorted(row[:2] for row in predictions) == sorted(
        (file.file_id, labels.get(file.file_id)) for file in test_files
    )
    assert (
        mean(label == predicted for _, label, predicted, _ in predictions if label)
        >= 0.9
    )


def test_identical_texts_get_identical_predictions(spark, odd_dir):
    texts = {file.file_id: file.file_text for file in plain_tables(odd_dir).inbox_files}
    predictions = collect_rows(models.classify_file_types(spark, odd_dir))
    assert all(
        predicted is not None and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )
    assert all(
        len({row[2:] for row in rows}) == 1
        for rows in group_by(predictions, lambda row: texts[row[0]]).values()
    )


@pytest.mark.parametrize(
    "query", [models.suggest_column_mappings, models.classify_file_types]
)
def test_predictions_are_null_without_training_data(spark, odd_dir, query):
    assert {
        row[2:]
        for row in collect_rows(
            query(spark, odd_dir, learn_before=datetime(2000, 1, 1))
        )
    } == {(None, None)}


def test_failure_risk_beats_base_rate_brier_score(spark, sample_dir):
    log_rows = plain_tables(sample_dir).run_log
    base_rate = mean(
        row.status != 200
        for row in log_rows
        if row.entry_date < defaults.LEARN_FAILURES_BEFORE
    )
    predictions = collect_rows(models.predict_run_failures(spark, sample_dir))
    assert {row[:2] for row in predictions} == {
        (r.etl_id, r.status != 200)
        for r in log_rows
        if r.entry_date >= defaults.LEARN_FAILURES_BEFORE
    }
    assert mean((risk - failed) ** 2 for _, failed, risk in predictions) < mean(
        (base_rate - failed) ** 2 for _, failed, _ in predictions
    )


def test_failure_risk_does_not_leak_current_or_future_outcomes(
    spark, odd_rows, odd_dir, tmp_path
):
    cutoff = datetime(2024, 10, 27, 1)
    log_rows = odd_rows["run_log"]
    modified_rows = [
        row | {"status": 200, "response": ""} if row["entry_date"] >= cutoff else row
        for row in log_rows
    ]
    ids_through_cutoff = {
        row["etl_id"] for row in log_rows if row["entry_date"] <= cutoff
    }
    original_risks, modified_risks = (
        {
            etl_id: risk
            for etl_id, _, risk in collect_rows(
                models.predict_run_failures(spark, input_dir)
            )
            if etl_id in ids_through_cutoff
        }
        for input_dir in (odd_dir, write_tables(tmp_path, run_log=modified_rows))
    )
    assert (
        original_risks
        and original_risks == modified_risks
        and all(0 < risk < 1 for risk in original_risks.values())
    )


def test_anomalous_files_in_stable_feed_rank_first(spark, tmp_path):
    rng, rows = Random(0), []
    # Synthetic files: twenty normal ones, plus one outlier per feature.
    anomalies = {
        "size": {"count": 4},
        "amounts": {"scale": 1000},
        "credit_share": {"scale": -1},
        "empty_share": {"text": None},
    }
    for name in [*anomalies, *map(str, range(20))]:
        file_spec = {
            "count": rng.randint(38, 42),
            "scale": 1,
            "text": "x",
        } | anomalies.get(name, {})
        for _ in range(file_spec["count"]):
            cells = dict.fromkeys(
                ("account", "ledger", "costcenter", "profitcenter"), file_spec["text"]
            )
            cells["ccy1amt"] = str(rng.randint(100, 900) * file_spec["scale"])
            rows.append(
                {
                    "row_id": len(rows),
                    "source_file": name,
                    "client_id": 1,
                    "dest_file_id": 21,
                    "ruleset_id": 1,
                }
                | cells
            )
    scores_df = models.score_unusual_files(
        spark, write_tables(tmp_path, ledger_rows=rows, rulesets=[{"ruleset_id": 1}])
    )

    ranked = sorted(
        collect_rows(scores_df.select("place", "score", "source_file", "reason"))
    )
    assert [row[0] for row in ranked] == list(range(1, 25))
    assert {row[2:] for row in ranked[:4]} == {(name, name) for name in anomalies}
    assert ranked[3][1] > 5 > 2 > ranked[4][1]
