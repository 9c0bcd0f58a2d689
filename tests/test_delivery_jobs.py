"""Tests for the workspace outputs of the inbox and request jobs. Files and clients are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgersieve.jobs.inbox import Inbox
from ledgersieve.plans.feeds import Configuration
from ledgersieve.queries import inbox, requests, streams
from ledgersieve.reports.run_history import error_hotspots
from ledgersieve.sinks import out_folders
from ledgersieve.sources.current import CurrentTables
from ledgersieve.sources.delimited import NO_HEADER_ERROR, NOT_UTF8_ERROR
from ledgersieve.sources.folders import read_inbox_folders
from tests.brute_force import deliveries as model
from tests.feeds import CONFIGURATION, make_delivery
from tests.support import (
    add_rows,
    assert_same_rows,
    expected_rows,
    get_workspace_args,
    plain_tables,
    collect_rows,
    read_stored_lines,
    read_stored_texts,
    write_tables,
)

TEXTS = {
    "GL März (1).txt": 'Text|Acct\r\n"é""x"|2\r\nNA|1',
    "GL_bad.txt": "Acct|Text\n|x",
    "UNMAPPED.txt": "a",
}
EXPECTED_PUBLISHED_FILES = {
    "1/11/GL März (1).txt": 'account\ttext\n0000000002\t"é""x"\n0000000001\t\n'
}


@pytest.fixture
def data_dir(spark, tmp_path):
    files = [
        make_delivery(index, name, text)
        for index, (name, text) in enumerate(TEXTS.items())
    ]
    run_history = [
        {
            "etl_id": 70,
            "settings_id": 1,
            "rec_file_name": "GL_bad.txt",
            "status": 400,
            "entry_date": datetime(2024, 1, 5),
        }
    ]
    return write_tables(
        tmp_path / "data", inbox_files=files, run_log=run_history, **CONFIGURATION
    )


@pytest.fixture
def inbox_root(tmp_path):
    root = tmp_path / "in box"
    misplaced_files = {
        "1/11/old/GL_nested.txt": "Acct\n1",
        "1/GL_loose.txt": "Acct\n1",
        "x/11/GL_unknown.txt": "Acct\n1",
    }
    for path, text in (
        {f"1/11/{name}": text for name, text in TEXTS.items()} | misplaced_files
    ).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def test_inbox_folder_run_publishes_logs_and_notifies(
    spark, data_dir, inbox_root, workspace
):
    outcomes_df = inbox.process_inbox_files(
        spark,
        data_dir,
        inbox_root=inbox_root,
        settings_id=1,
        **get_workspace_args(workspace),
    )

    assert_same_rows(
        outcomes_df.select("outcome", "rows_written"),
        [("processed", 2), ("invalid", 0)],
    )
    assert read_stored_texts(workspace, "out") == EXPECTED_PUBLISHED_FILES
    log_df = workspace.table("run_log").read()
    assert log_df.columns[:16] == list(vars(plain_tables(data_dir).run_log[0]))
    assert_same_rows(
        log_df.select("rec_file_name", "status"),
        [("GL März (1).txt", 200), ("GL_bad.txt", 400)],
    )
    assert_same_rows(
        error_hotspots(log_df, 5).select("message"), [("account is required.",)]
    )
    events = map(json.loads, read_stored_lines(workspace, "activity_events"))
    assert sorted(
        (event["status"], event["client_id"], event["dest_tool"]) for event in events
    ) == [
        (200, "ONE", "CLM"),
        (400, "ONE", "CLM"),
    ]
    notices_df = (
        workspace.table("rejection_notices")
        .read()
        .select("client_email", "rec_file_name", "message")
    )
    assert_same_rows(
        notices_df, [("one@example.com", "GL_bad.txt", "account is required.")]
    )


def test_every_inbox_file_is_published_or_rejected_under_its_original_name(
    spark, tmp_path, workspace
):
    settings = [CONFIGURATION["extract_settings"][0] | {"file_name_start": ""}]
    data_dir = write_tables(
        tmp_path / "data", **CONFIGURATION | {"extract_settings": settings}
    )
    names = [
        "_x.txt",
        ".x.txt",
        "GL_100%.txt",
        "at 10:30.txt",
        "a\\b [1].txt",
        "n" * 210 + ".txt",
    ]
    unreadable_files = {
        "empty.txt": b"",
        "latin.txt": "Acct|Text\n1|Müller".encode("latin-1"),
    }
    folder = tmp_path / "inbox" / "1" / "11"
    folder.mkdir(parents=True)
    for name, content in (dict.fromkeys(names, b"Acct\n1") | unreadable_files).items():
        (folder / name).write_bytes(content)
    inbox.process_inbox_files(
        spark,
        data_dir,
        inbox_root=str(tmp_path / "inbox"),
        **get_workspace_args(workspace),
    )

    expected_files = {f"1/11/{name}": "account\ttext\n0000000001\t\n" for name in names}
    assert read_stored_texts(workspace, "out") == expected_files
    assert_same_rows(
        out_folders.OutputFolders(workspace).contents.read().select("path"),
        [(path,) for path in expected_files],
    )
    rejected_df = (
        workspace.table("run_log")
        .read()
        .where("status = 400")
        .select("rec_file_name", "outcome", "response")
    )
    assert_same_rows(
        rejected_df,
        [
            ("empty.txt", "unreadable", NO_HEADER_ERROR),
            ("latin.txt", "unreadable", NOT_UTF8_ERROR),
        ],
    )


def test_file_redelivered_to_watched_folder_is_reprocessed_once(
    spark, data_dir, inbox_root, workspace
):
    def run_stream():
        log_df = streams.stream_run_log(
            spark, data_dir, inbox_root=inbox_root, workspace=workspace.folder.path
        )
        return log_df.count(), read_stored_texts(workspace, "out")

    assert run_stream() == (2, EXPECTED_PUBLISHED_FILES)
    (path,) = EXPECTED_PUBLISHED_FILES
    Path(inbox_root, path).write_text("Acct\n3")
    assert run_stream() == run_stream() == (3, {path: "account\ttext\n0000000003\t\n"})


def test_watched_folders_are_polled_at_configured_interval(
    spark, data_dir, tmp_path, workspace, monkeypatch
):
    folder = tmp_path / "inbox" / "1" / "11"
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) > 1:
            raise InterruptedError
        (folder / "GL.txt").write_text("Acct\n3")

    folder.mkdir(parents=True)
    monkeypatch.setattr("ledgersieve.streaming.deliveries.sleep", fake_sleep)
    options = {
        "inbox_root": str(tmp_path / "inbox"),
        "every": "2 minutes",
        "workspace": workspace.folder.path,
    }
    with pytest.raises(InterruptedError):
        streams.stream_inbox(spark, data_dir, **options)
    assert sleep_calls == [120, 120] and list(read_stored_texts(workspace, "out")) == [
        "1/11/GL.txt"
    ]


def test_file_modified_after_validation_is_not_published(
    spark, data_dir, inbox_root, workspace
):
    config = Configuration.of(CurrentTables(spark, data_dir, None))
    job = Inbox(read_inbox_folders(spark, inbox_root), config, workspace)
    outcomes_df = job.judge(job.runs())
    Path(inbox_root, *EXPECTED_PUBLISHED_FILES).write_text("Acct|Text\n|unchecked")
    with pytest.raises(PySparkException, match="changed after it was checked"):
        job.publish(outcomes_df)
    assert not read_stored_texts(workspace, "out")


def test_log_ids_are_unique_across_input_log_and_all_jobs(spark, data_dir, workspace):
    inbox.process_inbox_files(spark, data_dir, **get_workspace_args(workspace))
    add_rows(data_dir, "run_log", [{"etl_id": 500}])
    inbox.resume_inbox_run(
        spark, data_dir, **get_workspace_args(workspace.for_run("resumed"))
    )
    first_id, second_id, third_id = sorted(
        row[0] for row in collect_rows(workspace.table("run_log").read())
    )
    assert 70 < first_id < second_id < 500 < third_id


def test_payload_integers_preserve_original_text(spark, tmp_path):
    long_integer = "9" * 1200
    array_contents = [
        f'-0, {long_integer},-{long_integer} ,"[-0,", "\\", -0]", 0, null, -0 ',
        "-00",
        f"0{long_integer}",
        "-0 1",
    ]
    bodies = [
        f'{{"aid": "", "type": "", "sid": "", "cid": "", "filedata": {{"a": [{items}]}}}}'
        for items in array_contents
    ]
    bodies.append(bodies[0].replace('"type": ""', '"type": -0'))
    api_requests = [
        {"request_id": n, "client_id": 1, "body": body} for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, api_requests=api_requests)
    expected = expected_rows("scan_json_columns", data_dir)
    assert [row[-1] for row in expected] == [
        "-0",
        long_integer,
        f"-{long_integer}",
        "[-0,",
        '", -0]',
        "0",
        None,
        "-0",
    ]
    assert_same_rows(requests.scan_json_columns(spark, data_dir), expected)


def test_only_newer_valid_delivery_overwrites_output(spark, tmp_path, workspace):
    names = ["GL_kept.txt", "GL_newer.txt", "GL_older.txt", "GL_failed.txt"]
    first_batch = [
        make_delivery(index, name, "Acct\n1") for index, name in enumerate(names)
    ]
    second_batch = [
        make_delivery(5, names[1], "Acct\n2", 6),
        make_delivery(6, names[2], "Acct\n2", 4),
        make_delivery(7, names[3], '"', 6),
    ]
    for run_id, files in (("one", first_batch), ("two", second_batch)):
        batch_dir = write_tables(tmp_path / run_id, inbox_files=files, **CONFIGURATION)
        inbox.deliver_clean_extracts(
            spark, batch_dir, **get_workspace_args(workspace.for_run(run_id))
        )
    expected = {
        f"1/11/{name}": f"account\ttext\n000000000{2 if name == names[1] else 1}\t\n"
        for name in names
    }
    assert read_stored_texts(workspace, "out") == expected


def test_each_due_schedule_logs_its_own_runs(spark, data_dir, workspace):
    summary_df = inbox.run_due_schedules(
        spark, data_dir, as_of=datetime(2024, 1, 5), **get_workspace_args(workspace)
    )
    assert_same_rows(summary_df, [(1, 1, "ran", 1, 1, 2), (2, 1, "ran", 1, 1, 2)])
    exec_type_by_id = dict(
        collect_rows(workspace.table("run_log").read().select("etl_id", "exec_type"))
    )
    assert list(exec_type_by_id.values()) == ["SCHEDULER"] * 4
    assert read_stored_texts(workspace, "out") == EXPECTED_PUBLISHED_FILES


def test_resume_logs_success_only_after_write_and_skips_completed_files(
    spark, data_dir, workspace, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    def resume(run_id):
        result_df = inbox.resume_inbox_run(
            spark, data_dir, **get_workspace_args(workspace.for_run(run_id))
        )
        return [row[2:4] for row in sorted(collect_rows(result_df))]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(out_folders, "write_consecutive_lines", fail_write)
        resume("stopped")
    assert not workspace.table("run_log").commits()

    assert resume("stopped") == [(0, "new"), (1, "retried"), (0, "new")]
    files_before_rerun = read_stored_texts(workspace, "out", with_times=True)
    assert resume("again") == [(1, "skipped"), (2, "retried"), (0, "new")]
    assert read_stored_texts(workspace, "out") == EXPECTED_PUBLISHED_FILES
    assert read_stored_texts(workspace, "out", with_times=True) == files_before_rerun
    (first_id, second_id), (third_id,) = (
        sorted(
            row[0]
            for row in collect_rows(
                workspace.for_run(run_id).table("run_log").of_this_run()
            )
        )
        for run_id in ("stopped", "again")
    )
    assert 70 < first_id < second_id < third_id


def test_unreadable_files_and_malformed_bodies_are_quarantined(
    spark, odd_dir, workspace
):
    tables = plain_tables(odd_dir)
    inbox.scan_delimited(spark, odd_dir, **get_workspace_args(workspace))
    requests.scan_json_columns(spark, odd_dir, **get_workspace_args(workspace))
    assert_same_rows(
        workspace.table("unreadable_files")
        .read()
        .where("reason != ''")
        .select("file_id"),
        [
            (file.file_id,)
            for file, separator in model.iter_files_with_separator(tables)
            if not model.read(file, separator)
        ],
    )
    assert_same_rows(
        workspace.table("malformed_requests")
        .read()
        .where("reason != ''")
        .select("request_id", "body"),
        [
            (request.request_id, request.body)
            for request, body in model.requests(tables)
            if not body
        ],
    )


def test_requests_are_published_or_quarantined_and_their_runs_logged(
    spark, odd_dir, workspace
):
    requests.process_api_requests(spark, odd_dir, **get_workspace_args(workspace))
    runs = sorted(
        model.request_runs(plain_tables(odd_dir)),
        key=lambda item: (item[0].received_at, item[0].request_id),
    )

    expected_files = {
        (request.client_id, name): "\n".join([*run.lines(), ""])
        for request, _, name, run in runs
        if name
    }
    published_files = read_stored_texts(workspace, "out")
    assert sorted(published_files.values()) == sorted(expected_files.values())
    assert all(path.count("/") == 2 for path in published_files)
    assert_same_rows(
        workspace.table("refused_requests")
        .read()
        .where("reason != ''")
        .select("request_id", "outcome"),
        [
            (request.request_id, run.outcome)
            for request, _, name, run in runs
            if not name
        ],
    )
    expected_log = [
        (request.request_id, 200 if name else 400, "API")
        for request, setting, name, _ in runs
        if setting
    ]
    assert_same_rows(
        workspace.table("run_log")
        .read()
        .select("delivery_id", "status", "exec_method"),
        expected_log,
    )
    assert len(read_stored_lines(workspace, "activity_events")) == len(expected_log)


def test_upload_is_written_or_rejected_with_reason(spark, tmp_path, workspace):
    valid_payload = {
        "companycode": ["1", "1"],
        "fiscalyear": [1, 2],
        "ccy1amt": ["5-", "5"],
    }
    valid_payload |= {"accountdescription": [" a ", None], "profitcenter": [None, ""]}
    payloads = [
        valid_payload,
        valid_payload | {"ccy1amt": [None, None]},
        {name: valid_payload[name] for name in valid_payload if name != "fiscalyear"},
    ]
    bodies = (
        json.dumps(
            {"aid": "", "type": "GLBALS", "sid": "", "cid": "", "filedata": data}
        )
        for data in payloads
    )
    api_requests = [
        {
            "request_id": n,
            "client_id": 1,
            "received_at": datetime(2024, 1, 2),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    requests.upload_gl_json(
        spark,
        write_tables(tmp_path / "data", api_requests=api_requests),
        **get_workspace_args(workspace),
    )

    expected_text = "companycode\tccy1amt\taccountdescription\tprofitcenter\n1\t5\ta \t0.00\n1\t5\t\t\n"
    assert read_stored_texts(workspace, "uploads") == {
        "1/GL_clean_file20240102000000_0.txt": expected_text
    }
    rejected_df = (
        workspace.table("refused_requests").read().select("request_id", "reason")
    )
    assert_same_rows(
        rejected_df, [(1, "Duplicate rows found!"), (2, "Missing columns: fiscalyear")]
    )
