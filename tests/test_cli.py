"""Tests for the command-line interface."""

import json

import pytest

from ledgersieve.cli import ENTRY_POINTS, build_parser, main
from ledgersieve.sources.delimited import (
    NO_HEADER_ERROR,
    NOT_UTF8_ERROR,
    UNCLOSED_QUOTE_ERROR,
    TOO_MANY_FIELDS_ERROR,
)
from tests.support import assert_same_rows, expected_rows, read_stored_texts


def test_default_command_runs_general_ledger_job(spark, odd_dir, tmp_path):
    main(
        [
            "--data",
            odd_dir,
            "--workspace",
            str(tmp_path),
            "--run-id",
            "r1",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        expected_rows("etl_gl_balances", odd_dir),
    )
    assert [path.name for path in (tmp_path / "gl_balances_status").iterdir()] == [
        "commit=v0000000000-r1"
    ]


def test_options_are_passed_to_query(spark, odd_dir, capsys):
    main(["search_masters", "--data", odd_dir, "--terms", "closing", "nothing"])
    stdout = capsys.readouterr().out
    assert "General" in stdout and "Payables" not in stdout


def test_options_are_parsed_to_typed_values():
    options = build_parser().parse_args(
        [
            "overdue_schedules",
            "--data",
            "d",
            "--as-of",
            "2024-02-03T04:05",
            "--days",
            "7",
        ]
    )
    assert (options.as_of.minute, options.days) == (5, 7)


def test_every_command_has_help(capsys):
    for args in ([], *([name] for name in ENTRY_POINTS)):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "--inbox-root" in capsys.readouterr().out


def test_transform_files_applies_json_ruleset_to_files_of_any_size(
    spark, tmp_path, workspace
):
    ruleset = {
        "unique_column": ["Acc.No"],
        "validation_rules": [{"column": "Amount", "type": "Currency", "required": 1}],
        "transform_rules": [{"column": "Amount", "rules": ["replace_values"]}],
    }
    # Synthetic files. After the first two, most are intentionally invalid.
    texts = {
        "a +é.txt": "\N{BYTE ORDER MARK}Acc.No;Amount\r\n"
        + "".join(f"{n};{n}-\r\n" for n in range(2000)),
        "b.txt": '\rAmount;Other;Acc.No\r"1,5";x;NA',
        "c.txt": "Acc.No;Amount\n1;2\n1;3",
        "d.txt": "Acc.No;Amount\n1;2;3",
        "e.txt": 'Acc.No;Amount\n1;"2',
        "f.txt": "",
        "g.txt": "Acc.No;Amount\n\udcfc;1",
        "h.txt": "Amount\n1",
        "_i.txt": "Amount;Acc.No;Amount",
    }
    (tmp_path / "rules.json").write_text(json.dumps(ruleset))
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode(errors="surrogateescape"))
    options = [
        "--ruleset",
        str(tmp_path / "rules.json"),
        "--separator",
        ";",
        "--workspace",
        workspace.folder.path,
    ]
    main(["transform_files", "--data", str(tmp_path / "*.txt"), *options])

    assert {
        path.split("/")[-1]: text
        for path, text in read_stored_texts(workspace, "transformed_files").items()
    } == {
        "a +é.txt": "Acc.No\tAmount\n" + "".join(f"{n}\t{n}\n" for n in range(2000)),
        "b.txt": "Amount\tOther\tAcc.No\n1,5\tx\t\n",
        "_i.txt": "Amount\tAcc.No\tAmount.3\n",
    }
    rejected_df = workspace.table("transformed_status").read().where("status != 200")
    reasons = [
        "Duplicate rows found!",
        TOO_MANY_FIELDS_ERROR,
        UNCLOSED_QUOTE_ERROR,
        NO_HEADER_ERROR,
        NOT_UTF8_ERROR,
        "Missing columns: Acc.No",
    ]
    assert_same_rows(
        rejected_df.selectExpr("left(right(source_file, 5), 1)", "response"),
        zip("cdefgh", reasons),
    )


def test_transform_file_writes_to_result_path_only_when_valid(spark, tmp_path, capsys):
    ruleset = {
        "remove_duplicates": True,
        "validation_rules": [{"column": "a", "required": True, "length": 4}],
    }
    (tmp_path / "rules.json").write_text(json.dumps(ruleset))
    for name, text in {
        "good": 'a\tb\n2\tNA\n"x\r\ny"\t1\n2\n1\t1',
        "bad": "a\tb\n\t1\n12345",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
        paths = {
            "--data": name,
            "--ruleset": "rules.json",
            "--result-path": f"out/{name}.txt",
        }
        main(
            [
                "transform_file",
                *(f"{option}={tmp_path / path}" for option, path in paths.items()),
            ]
        )
    output_files = {
        path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()
    }
    assert output_files == {"good.txt": b'a\tb\n2\t\n"x\r\ny"\t1\n1\t1\n'}
    assert "a is required.; a length greater than 4" in capsys.readouterr().out
