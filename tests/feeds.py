"""Configuration and an inbox file factory for a synthetic test client."""

from datetime import datetime

FEED = {"client_id": 1, "erp_id": 1, "tool_id": 11, "dest_file_id": 21}
CONFIGURATION = {
    "master_codes": [
        {"code_id": 11, "kind": "tool", "code_name": "Closing", "short_code": "CLM"},
        {
            "code_id": 21,
            "kind": "file_type",
            "code_name": "General",
            "short_code": "GL",
        },
        {"code_id": 41, "kind": "rule", "code_name": "add_leading_zeros"},
    ],
    "rulesets": [
        {
            "ruleset_id": 1,
            "details": [{"column_name": "account", "required": 1, "rules": "41"}],
        }
    ],
    "erp_clients": [
        {
            "client_id": 1,
            "client_name": "One",
            "client_short": "ONE",
            "client_email": "one@example.com",
        }
    ],
    "extract_settings": [
        FEED
        | {
            "settings_id": settings_id,
            "ruleset_id": 1,
            "file_name_start": prefix,
            "data_format": "txt",
            "column_delimiter": "pipe",
        }
        for settings_id, prefix in ((1, "GL"), (2, "UNMAPPED"))
    ],
    "column_mappings": [
        {
            "detail_id": 1,
            "settings_id": 1,
            "source_column": "Acct",
            "dest_column": "account",
            "ordinal": 1,
        },
        {
            "detail_id": 2,
            "settings_id": 1,
            "source_column": "Text",
            "dest_column": "text",
            "ordinal": 2,
        },
    ],
    "run_schedules": [
        FEED
        | {
            "scheduler_id": scheduler_id,
            "file_name_start": "1",
            "active": "Y",
            "date_from": datetime(2024, 1, 1),
        }
        for scheduler_id in (1, 2)
    ],
}


def make_delivery(file_id, name, text, day=5):
    return FEED | {
        "file_id": file_id,
        "file_name": name,
        "file_text": text,
        "is_regular": True,
        "modified_at": datetime(2024, 1, day),
    }
