"""Previews of the built-in rules applied to staged rows. Each report is a single projection with no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lower, upper

from ledgersieve.functions import rules
from ledgersieve.functions.text import trimmed
from ledgersieve.functions.values import to_currency, to_double, to_us_date


def clean_descriptions(ledger: DataFrame) -> DataFrame:
    """Apply each text rule to the account descriptions. ``cleaned`` is the result of the standard rule chain."""
    description = col("accountdescription")
    return ledger.select(
        "row_id",
        rules.remove_leading_space(description).alias("no_leading"),
        rules.remove_trailing_space(description).alias("no_trailing"),
        rules.remove_whitespace_between(description).alias("collapsed"),
        upper(description).alias("upper_text"),
        lower(description).alias("lower_text"),
        rules.remove_special_characters(description).alias("no_special"),
    ).withColumn("cleaned", upper(rules.remove_whitespace_between(col("no_special"))))


def normalize_accounts(ledger: DataFrame) -> DataFrame:
    """Return each account unpadded, zero-padded and in a canonical form for comparison across ERPs."""
    account = col("account")
    return ledger.select(
        "row_id",
        rules.remove_leading_zero(account).alias("unpadded"),
        rules.add_leading_zeros(account).alias("padded"),
        rules.add_leading_zeros(rules.remove_leading_zero(trimmed(account))).alias(
            "canonical"
        ),
    )


def normalize_currencies(ledger: DataFrame) -> DataFrame:
    """Uppercase each row's three currency codes and normalize them to three characters where possible."""
    currency_columns = ("ccy1", "ccy2", "ccy3")
    currencies = ledger.select(
        "row_id",
        isnull("ccy1").alias("defaulted"),
        to_currency("ccy1").alias("ccy1"),
        *(upper(trimmed(name)).alias(name) for name in currency_columns[1:]),
    )
    invalid_length_count_sql = " + ".join(
        f"IF(length({name}) != {rules.CURRENCY_WIDTH}, 1, 0)"
        for name in currency_columns
    )
    return currencies.select(
        "row_id",
        *(
            rules.change_four_digit_currency_to_three(col(name)).alias(name)
            for name in currency_columns
        ),
        "defaulted",
        expr(invalid_length_count_sql).alias("reshaped"),
    )


def convert_amounts(ledger: DataFrame) -> DataFrame:
    """Unpivot the three amounts, default empty ones to zero, and return them signed and unsigned as text and doubles."""
    amounts = ledger.selectExpr(
        "row_id",
        "stack(3, 'ccy1amt', ccy1amt, 'ccy2amt', ccy2amt, 'ccy3amt', ccy3amt) AS (column_name, raw)",
    )
    filled = rules.empty_to_zero(col("raw"))
    amount_strings = amounts.select(
        "row_id",
        "column_name",
        filled.alias("filled"),
        rules.replace_values(filled).alias("unsigned_text"),
    )
    return amount_strings.withColumns(
        {
            "as_double": to_double("filled"),
            "unsigned_double": to_double("unsigned_text"),
        }
    )


def convert_rate_dates(fx_rows: DataFrame) -> DataFrame:
    """Parse each FX rate's date string as a date, and split the string into ``month``, ``day`` and ``year``."""
    raw_date = col("ratedate")
    date_parts = (
        rule.transform(raw_date).alias(name)
        for name, rule in rules.DATE_PART_RULES.items()
    )
    return fx_rows.select("row_id", to_us_date(raw_date).alias("rate_day"), *date_parts)
