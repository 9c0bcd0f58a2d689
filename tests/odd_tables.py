"""Generate small tables of edge-case rows. All data is synthetic, and much of it is intentionally malformed.

Values are sampled from small pools so that ties, duplicates and collisions are common.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from ledgersieve.sources.tables import FX_COLUMNS, LEDGER_COLUMNS
from tests.brute_force.cells import BUILT_IN_RULES

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        f"{NBSP}7{WIDE_SPACE}",
        "\x1f7",
        "7\n",
        "\x857",
        "NA",
        " nan ",
        "000",
        "0042",
        "+5",
        "-0",
    ),
    *(
        "12.",
        ".5",
        "1e3",
        "25E-4",
        "0.0005",
        "7d",
        "1_000",
        "inf",
        "NaN",
        "٣",
        "12345678.50",
        "1,200.50",
        "1200.5-",
    ),
    *(
        "-5-",
        "--5",
        "999999999999999.99",
        "1.234",
        "2/29/2024",
        "2/30/2024",
        "1/5/0001",
        "01/01/0000",
        "10/10/1582",
    ),
    *(
        " 1/5/2024",
        "1/5/2024\n",
        "1//",
        "Straße",
        "İx",
        "ΟΔΟΣ",
        "e\N{COMBINING ACUTE ACCENT}",
        "😀😀",
        "𝐀𝐁𝐂𝐃",
        "²_½",
    ),
    *(
        'say "hi"',
        '"',
        "a\tb",
        "a|b,c",
        "a\r\nb",
        "a\\b",
        " a  (b) *c ",
        "EURO",
        "gb",
        "x" * 300,
    ),
]
TYPICAL_VALUES = {
    "companycode": ["10", "10", " 10", "20"],
    "account": [*map(str, range(100, 112)), "0100", "100 "],
    "fiscalyear": ["2024", "2024", "2024", "2023"],
    "period": ["1", "01", "2", "6", "13"],
    "ccy1": ["USD", "EUR", "eur ", "GBP", None],
    "ccy1amt": ["1.50", "-2", "3.25", "1,000.00", "4-"],
    "ratedate": ["1/31/2024", "01/31/2024", "2/1/2024", "12/31/2022"],
    "fromcurrency": [
        "USD",
        "EUR",
        "GBP ",
        "CHF",
        "SEK",
        "JPY",
        "INR",
        "ZAR",
        "AUD",
        "NOK",
        "usd",
    ],
    "exchangerate": ["1.25", "0.5", " 3 ", "2e-1", "7", "1.5", "0", "-1"],
}
TYPICAL_VALUES["tocurrency"] = TYPICAL_VALUES["fromcurrency"]

FEED_COLUMNS = [
    "account",
    "ccy1",
    "ccy1amt",
    "ratedate",
    "month",
    "year",
    'odd\t"name"',
]
SOURCE_COLUMNS = ["a", "b", "c", "A", "", "NA", "x,y|z", "[BLANK]"]
PREFIXES = [
    "",
    "G",
    "GLBALS",
    "GLBALS_S",
    "GLBALS_S_C",
    "GLBALS_T",
    "APBALS",
    "g%",
    "😀",
]
FILE_NAMES = [
    *(
        "GLBALS_S_C_20240229235959.txt",
        "GLBALS_S_C_20240230000000.txt",
        "GLBALS_T__00000101000000_x.csv",
        "GLBALS.txt",
    ),
    *(
        "APBALS_S_C_20240101000060.a.txt",
        "G",
        ".txt",
        "g%.txt",
        "gx.TXT",
        "😀_é.txt",
        "../../up.txt",
        "G" * 300 + ".txt",
    ),
]
PATTERNS = {
    "digits_only": "[^0-9]",
    "no_brackets": r" ?\([^)]*\)",
    "broken": "([A-Z",
    "blank": "",
    "missing": None,
}
RULE_IDS = {name: 41 + index for index, name in enumerate([*BUILT_IN_RULES, *PATTERNS])}

# This client's feeds do not overlap, so its deliveries reach the validation and transformation steps.
CLEAN_FEED = {"client_id": 4, "erp_id": 1, "tool_id": 11, "dest_file_id": 21}
CLEAN_SETTINGS_IDS = range(41, 71)

RESPONSES = [
    *(
        "",
        "Unable to apply the rule x on column {'a': 'b'}",
        "[{'a': 'one'}, {'b': 'one'}, {'': ''}]",
        "[{'a':'tight'}]",
    ),
    *(f"[{{'k': 'message {letter}'}}]" for letter in "abcdeé"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "master_codes": generator.codes(),
        "rulesets": generator.numbered("ruleset_id", 90, generator.ruleset),
        "erp_clients": generator.numbered("client_id", 5, generator.client),
        "extract_settings": generator.numbered("settings_id", 70, generator.setting),
        "column_mappings": generator.flattened("detail_id", 72, generator.mapping),
        "run_schedules": generator.numbered("scheduler_id", 90, generator.schedule),
        "config_edits": generator.numbered("edit_id", 260, generator.edit),
        "inbox_files": generator.numbered("file_id", 260, generator.file),
        "api_requests": (
            requests := generator.numbered("request_id", 300, generator.request)
        )
        + requests[::7],
        "run_log": generator.numbered("etl_id", 900, generator.log_row),
        "ledger_rows": generator.flattened(
            "row_id",
            170,
            lambda _: generator.staged_file(LEDGER_COLUMNS, range(0, 92, 3)),
        ),
        "fx_rows": generator.flattened(
            "row_id", 50, lambda _: generator.staged_file(FX_COLUMNS, range(1, 92, 3))
        ),
    }


class _TableGenerator(Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.last_file = {}

    def one(self, *options):
        return self.choice(options)

    def numbered(self, id_column, count, make_row):
        rows = [
            {id_column: row_id} | make_row(row_id) for row_id in range(1, count + 1)
        ]
        return self.sample(rows, count)

    def flattened(self, id_column, count, make_rows):
        rows = [row for group_id in range(1, count + 1) for row in make_rows(group_id)]
        return self.numbered(id_column, len(rows), lambda row_id: rows[row_id - 1])

    def time(self):
        day = self.one(
            datetime(2024, 3, 9),
            datetime(2024, 3, 10),
            datetime(2024, 10, 27),
            datetime(2024, 11, 30, 22),
        )
        return day + timedelta(
            minutes=30 * self.randrange(8), microseconds=self.one(0, 0, 0, 1, 999_999)
        )

    def feed(self):
        return {
            "client_id": self.one(1, 1, 1, 2, 9),
            "erp_id": self.one(1, 1, 1, 1, 1, 2, 11),
            "tool_id": self.one(11, 11, 11, 11, 11, 12, 1),
            "dest_file_id": self.one(21, 21, 21, 21, 22, 23, 99),
        }

    def cell(self, column, edge_case_rate):
        return self.choice(
            EDGE_CASE_TEXTS
            if self.random() < edge_case_rate
            else TYPICAL_VALUES.get(column, ["1", "2", None])
        )

    def links(self):
        return {
            name: self.one(None, [], [1], [2, 1, 1, None], [11, 12, 77], [None, 11])
            for name in ("erp_ids", "tool_ids")
        }

    def codes(self):
        fields = (
            "code_id",
            "kind",
            "code_name",
            "short_code",
            "description",
            "tool_id",
            "rule_regexp",
        )
        rows = [
            (1, "erp", "First", "LEDGER", "100% hosted"),
            (2, "erp", "A LeDgEr"),
            (11, "tool", "Closing", "CLM"),
            (12, "tool", "Ledgerly", "CLM", "bals"),
            (21, "file_type", "General", "GLBALS", None, 11),
            (22, "file_type", "Payables", "APBALS", None, 12),
            (23, "file_type", "Payables again", "APBALS", "ledger", 1),
            (24, "file_type", "Nameless", None, None, 11),
            *(
                (rule_id, "rule", name, None, None, None, PATTERNS.get(name, "("))
                for name, rule_id in RULE_IDS.items()
            ),
        ]
        return [dict(zip(fields, row)) for row in rows]

    def ruleset(self, ruleset_id):
        columns = (LEDGER_COLUMNS, FX_COLUMNS, FEED_COLUMNS)[ruleset_id % 3]
        valid_ids = [
            str(rule_id)
            for name, rule_id in RULE_IDS.items()
            if name not in ("broken", "blank", "missing")
        ]
        valid_ids = valid_ids * 2 + [str(RULE_IDS["split_column_date"])]
        valid_ids.remove(str(RULE_IDS["remove_column"]))
        edge_case_ids = [
            "041",
            f"{NBSP}42 ",
            "",
            "11",
            "4x",
            "9" * 30,
            *(str(RULE_IDS[name]) for name in PATTERNS),
        ]

        def make_entry():
            rule_ids = [
                self.choice(edge_case_ids if self.random() < 0.03 else valid_ids)
                for _ in range(self.randrange(4))
            ]
            return {
                "column_name": (
                    "ccy1"
                    if "ccy1" in columns and self.random() < 0.1
                    else self.choice(columns)
                ),
                "column_type": self.choice(
                    ["String", "", None] * 12
                    + ["NUMERIC", "currency", "Currency", "Date", "Text"]
                ),
                "column_length": self.choice([0, None, 400] * 8 + [3, 10, -1]),
                "required": self.choice([0, None] * 4 + [1, 2]),
                "rules": ",".join(rule_ids) or self.one("", None),
            }

        entries = [make_entry() for _ in range(self.randrange(7))]
        if ruleset_id % 15 == 0:
            breaking_rule = self.one(
                "add_leading_zeros", "change_date_format", "remove_column"
            )
            entries = [
                {
                    "column_name": "account",
                    "column_length": 5,
                    "required": 1,
                    "rules": str(RULE_IDS[breaking_rule]),
                }
            ]
        return self.feed() | {
            "ruleset_name": f"rules {ruleset_id % 40}",
            "uniq_flds": self.choice(
                [None, "", " , ".join(self.sample(columns[:5], 3))] * 6
                + [" ", "nowhere"]
            ),
            "details": self.choice([entries] * 20 + [None, [*entries, None]]),
            "entry_date": self.time(),
        }

    def client(self, _):
        names = {
            "client_name": self.one("Ledger & Co", "Émile"),
            "client_short": self.one("AA", "AA", "BB", "aa"),
        }
        return (
            names
            | self.links()
            | {"client_email": "books@example.com", "entry_date": self.time()}
        )

    def setting(self, settings_id):
        clean_overrides = CLEAN_FEED | {
            "ruleset_id": 3 * (settings_id - 41) + 2,
            "file_name_start": f"GLBALS_{settings_id}",
        }
        defaults = self.feed() | {
            "ruleset_id": self.randrange(2, 48, 3),
            "data_format": self.one("txt", "txt", "txt", "csv", "a.txt"),
            "column_delimiter": self.one("pipe", "pipe", "pipe", "comma", "Pipe"),
            "file_name_start": self.choice(PREFIXES),
            "file_name_format": "",
            "entry_date": self.time(),
        }
        return (
            defaults | clean_overrides
            if settings_id in CLEAN_SETTINGS_IDS
            else defaults
        )

    def mapping(self, settings_id):
        dest_columns = self.choice(
            [FEED_COLUMNS] * 9
            + [FEED_COLUMNS[:4], [*FEED_COLUMNS, "day"], [*FEED_COLUMNS, "ccy1"], []]
        )
        entry_date = datetime(2023, self.one(1, 10), 1)
        return [
            {
                "settings_id": settings_id,
                "source_column": self.choice(SOURCE_COLUMNS),
                "dest_column": name,
            }
            | {"ordinal": self.randrange(5), "entry_date": entry_date}
            for name in dest_columns
        ]

    def schedule(self, _):
        number = str(self.randrange(20, 75))
        return self.one(self.feed(), CLEAN_FEED, CLEAN_FEED) | {
            "date_from": self.one(None, *(self.time() for _ in range(5))),
            "file_name_start": self.choice(
                [number] * 12
                + ["0" * 30 + number, f" {number}", f"{number}\n", "+1", "9" * 30, ""]
            ),
            "active": self.one("Y", "Y", "Y", "Y", "N", "y"),
            "entry_date": date(2024, 1, 1),
        }

    def edit(self, edit_id):
        rare_types = ["delete_ruleset", "delete_schedule", "save_client"]
        edit_type = (
            "delete_client"
            if edit_id == 9
            else self.choice(
                ["save_settings"] * 7
                + ["toggle_schedule", "save_ruleset"] * 3
                + rare_types
            )
        )
        ruleset_id = self.randrange(1, 50)
        values = (
            self.ruleset(ruleset_id)
            | self.setting(edit_id)
            | self.links()
            | {
                "ruleset_id": ruleset_id,
                "client_id": self.one(1, 2, 3, 3, 7, 9),
                "scheduler_id": self.randrange(30),
                "new_name": self.one("rules 1", "rules 7", "Rules 7"),
                "client_short": self.one("AA", "BB", "CC"),
                "file_name_start": self.one("", "", "GLBALS")
                + "".join(self.choices("ab", k=self.randrange(5))),
                "source_cols": self.choices(
                    [*SOURCE_COLUMNS, None], k=self.randrange(4)
                ),
                "dest_cols": self.choices([*FEED_COLUMNS, None], k=self.randrange(4)),
            }
        )
        return {
            name: value for name, value in values.items() if self.random() > 0.04
        } | {"edit_type": edit_type, "edited_at": self.time()}

    def file(self, file_id):
        separator = self.one("|", "|", "|", ",", "\t")

        def format_field(text):
            text = text or ""
            if self.random() < (0.9 if set(text) & set(f'"\r\n{separator}') else 0.1):
                return '"' + text.replace('"', '""') + '"' + self.one("", "", "", 'x"y')
            return text

        header = self.choices(SOURCE_COLUMNS, k=self.randint(1, 6))
        value_columns = self.choices(list(TYPICAL_VALUES), k=len(header))
        records = [header] + [
            [self.cell(column, 0.2) for column in value_columns[: self.one(9, 9, 9, 2)]]
            for _ in range(self.randrange(5))
        ]
        lines = [separator.join(map(format_field, record)) for record in records]
        if file_id <= 6:
            lines += [f"{index}" for index in range(1200)]
        text = self.one("", "", BOM, "\r\n") + "".join(
            line + self.one("\n", "\r", "\r\n", "\n\n") for line in lines
        )
        noise = "".join(self.choices(f'"""|,\t\r\na {BOM}', k=self.randrange(12)))
        clean_file = CLEAN_FEED | {
            "file_name": f"GLBALS_{self.choice(CLEAN_SETTINGS_IDS)}_{self.randrange(3)}.txt"
        }
        return self.one(
            clean_file, self.feed() | {"file_name": self.choice(FILE_NAMES)}
        ) | {
            "is_regular": self.random() < 0.95,
            "modified_at": self.time(),
            "file_text": self.choice(
                [text, text.rstrip("\r\n")] * 5 + [noise, noise, text + noise, None]
            ),
        }

    def request(self, request_id):
        upload_columns = [
            "companycode",
            "ccy1amt",
            "fiscalyear",
            "accountdescription",
            "profitcenter",
            "[BLANK]",
        ]
        num_rows = 1100 if request_id <= 8 else self.randrange(4)
        columns = self.one(
            upload_columns, self.sample(SOURCE_COLUMNS, self.randrange(7))
        )
        data = {
            name: [
                self.one(self.cell(name, 0.3), self.cell(name, 0.3), -index)
                for index in range(num_rows)
            ]
            for name in columns
        }
        body = {
            "aid": "CLM",
            "type": self.one("GLBALS", "GLBALS", "APBALS"),
            "sid": self.one("S", "T", "S_C", "../"),
            "cid": "C",
        }
        client_id = self.one(1, 1, 9, *[CLEAN_FEED["client_id"]] * 4)
        if client_id == CLEAN_FEED["client_id"]:
            body |= {
                "type": "GLBALS",
                "sid": str(self.choice(CLEAN_SETTINGS_IDS)),
                "cid": self.one("C", "/../.."),
            }
        mutations = [
            {"aid": "clm"},
            {"type": 7},
            {"sid": None},
            {"cid": ["C"]},
            {"filedata": []},
            {"filedata": None},
            {"more": {"a": []}},
        ]
        mutations += [
            {"filedata": data | {"z": values}}
            for values in (None, "", "x", 1, {}, ["x"] * 9)
        ]
        text = json.dumps(
            body | {"filedata": data} | self.choice([{}] * 50 + mutations),
            ensure_ascii=self.one(True, False),
        )
        malformed_bodies = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            text + "]",
            text + " x",
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        return {
            "client_id": client_id,
            "received_at": self.time(),
            "body": self.choice([text, f" {text}\n"] * 25 + malformed_bodies),
        }

    def log_row(self, _):
        return self.feed() | {
            "p_timestamp": self.one(
                f"{self.time():%Y%m%d%H%M%S}",
                "20240310023000",
                "",
                "20240230120000",
                "20240101240000",
            ),
            "exec_method": self.one("File", "File", "API"),
            "exec_type": self.one("SCHEDULER", "MANUAL", "Manual"),
            "settings_id": self.one(1, self.randrange(45)),
            "rec_file_name": self.choice(["", *FILE_NAMES]),
            "rec_file_checksum": "",
            "trans_file_name": self.one("", 'a"\nb'),
            "trans_file_checksum": "",
            "status": self.one(200, 400, 400, 500),
            "response": self.choice(RESPONSES),
            "user_id": 1,
            "entry_date": self.time(),
        }

    def staged_file(self, columns, ruleset_ids):
        edge_case_rate = self.one(0, 0.05, 0.5)
        rows = [
            {name: self.cell(name, edge_case_rate) for name in columns}
            for _ in range(self.randint(1, 9))
        ]
        if self.random() < 0.3:
            rows = self.last_file.get(columns, [])[self.one(0, 0, 1) :] + rows[
                :1
            ] * self.randrange(3)
        self.last_file[columns] = rows
        file_metadata = self.feed() | {
            "source_file": self.one("A/", "A/", "B/../", "")
            + f"{self.randrange(600)}.txt",
            "client_id": self.one(1, 1, 2, self.randrange(3, 30)),
            "ruleset_id": self.choice(ruleset_ids),
        }
        received_at = self.time()
        return [
            file_metadata
            | {
                "received_at": self.one(
                    received_at, received_at, received_at, self.time()
                )
            }
            | row
            for row in rows
        ]
