"""Built-in rulesets for jobs that run without stored configuration."""

from ledgersieve.functions.rules import BUILT_IN_RULES, FILL_CURRENCY
from ledgersieve.plans.ruleset import Ruleset

YEAR_LENGTH = 4

GL_BALANCES = Ruleset.from_config(
    {
        "unique_column": [
            "companycode",
            "account",
            "profitcenter",
            "fiscalyear",
            "period",
        ],
        "validation_rules": [
            {"column": "account", "required": True},
            {"column": "fiscalyear", "length": YEAR_LENGTH},
            {"column": "ccy1amt", "type": "currency"},
        ],
        "transform_rules": [
            {
                "column": "accountdescription",
                "rules": ["remove_special_characters", "remove_whitespace_between"],
            },
            {
                "column": "account",
                "rules": ["remove_trailing_space", "add_leading_zeros"],
            },
            {
                "column": "ccy1",
                "rules": [
                    "default_currency",
                    "remove_trailing_space",
                    "change_four_digit_currency_to_three",
                ],
            },
            {"column": "ccy1amt", "rules": ["replace_values"]},
        ],
    },
    rules=BUILT_IN_RULES | {FILL_CURRENCY.name: FILL_CURRENCY},
)

FX_RATES = Ruleset.from_config(
    {
        "validation_rules": [
            {"column": "ratedate", "required": True},
            {"column": "fromcurrency", "required": True},
            {"column": "exchangerate", "type": "currency"},
            {"column": "typeid", "type": "numeric"},
        ],
        "transform_rules": [
            {"column": "ratedate", "rules": ["remove_leading_space"]},
            {
                "column": "fromcurrency",
                "rules": ["remove_leading_space", "remove_trailing_space"],
            },
        ],
    }
)

GL_UPLOAD = Ruleset.from_config(
    {
        "unique_column": ["companycode", "ccy1amt"],
        "transform_rules": [
            {"column": "fiscalyear", "rules": ["remove_column"]},
            {"column": "accountdescription", "rules": ["remove_leading_space"]},
            {"column": "profitcenter", "rules": ["empty_to_zero"]},
            {"column": "ccy1amt", "rules": ["replace_values"]},
        ],
    }
)
