"""Reference implementations of the balance, exchange rate, control and profiling queries."""

from collections import Counter
from datetime import date
from itertools import combinations
from math import inf

from ledgersieve.sources.tables import LEDGER_COLUMNS
from tests.brute_force import group_by, model
from tests.brute_force.cells import amount, integer, is_money, number, trim, us_date


def normalize_code(text):
    return trim(text) or ""


def currency(row):
    return "USD" if row.ccy1 is None else trim(row.ccy1).upper()


def month(row):
    year = integer(row.fiscalyear)
    period = integer(row.period)
    return (
        date(year, period, 1)
        if year in range(1900, 3000) and period in range(1, 13)
        else None
    )


def snapshot(row):
    return row.client_id, row.dest_file_id, month(row), normalize_code(row.companycode)


def recency(row):
    return row.received_at, row.row_id


def amounts(rows):
    return [value for row in rows if (value := amount(row.ccy1amt)) is not None]


def get_valid_balances(tables):
    return [
        row
        for row in tables.ledger_rows
        if month(row) and amount(row.ccy1amt) is not None
    ]


def filter_to_latest_files(rows):
    for snapshot_rows in group_by(rows, snapshot).values():
        latest_file = max(snapshot_rows, key=recency).source_file
        yield from (row for row in snapshot_rows if row.source_file == latest_file)


def quotes(tables):
    """Yield valid quotes as (client, date, from, to, rate, row) in date order, with the latest received last on ties."""
    for row in sorted(
        tables.fx_rows,
        key=lambda row: (us_date(trim(row.ratedate)) or date.min, recency(row)),
    ):
        rate_date = us_date(trim(row.ratedate))
        source = trim(row.fromcurrency)
        target = trim(row.tocurrency)
        rate = number(row.exchangerate)
        if (
            rate_date
            and source
            and target
            and source != target
            and 0 < (rate or 0) < inf
        ):
            yield row.client_id, rate_date, source, target, rate, row


@model
def upsert_current_balances(tables):
    rows = (row for row in get_valid_balances(tables) if normalize_code(row.account))
    for balance_key, versions in group_by(
        rows,
        lambda row: (
            *snapshot(row),
            normalize_code(row.account),
            normalize_code(row.profitcenter),
        ),
    ).items():
        latest = max(versions, key=recency)
        yield *balance_key, currency(latest), amount(
            latest.ccy1amt
        ), latest.source_file, len(versions)


@model
def replace_period_snapshots(tables):
    for row in filter_to_latest_files(filter(month, tables.ledger_rows)):
        yield row.row_id, *snapshot(row), row.source_file, row.account, row.ccy1amt


@model
def control_totals(tables):
    for key, rows in group_by(
        tables.ledger_rows, lambda row: (row.source_file, currency(row))
    ).items():
        values = amounts(rows)
        debit = sum(value for value in values if value > 0)
        credit = -sum(value for value in values if value < 0)
        yield *key, len(rows), len(rows) - len(
            values
        ), debit, credit, debit - credit, debit + credit


@model
def redelivery_diff(tables):
    def sum_by_line(rows):
        rows_by_line = group_by(
            rows,
            lambda row: (normalize_code(row.account), normalize_code(row.profitcenter)),
        )
        return {
            line_key: sum(amounts(rows)) if amounts(rows) else None
            for line_key, rows in rows_by_line.items()
        }

    for key, rows in group_by(filter(month, tables.ledger_rows), snapshot).items():
        rows_by_file = group_by(rows, lambda row: row.source_file)
        latest_files = sorted(
            rows_by_file, key=lambda name: max(map(recency, rows_by_file[name]))
        )[-2:]
        old_totals = sum_by_line(rows_by_file[latest_files[0]])
        new_totals = sum_by_line(rows_by_file[latest_files[-1]])
        for line_key in old_totals.keys() | new_totals.keys():
            change_type = (
                "added"
                if line_key not in old_totals
                else "removed" if line_key not in new_totals else "changed"
            )
            if change_type != "changed" or old_totals[line_key] != new_totals[line_key]:
                yield *key, *line_key, *latest_files, change_type, old_totals.get(
                    line_key
                ), new_totals.get(line_key)


@model
def missing_periods(tables):
    rows = (
        row
        for row in tables.ledger_rows
        if month(row) and normalize_code(row.companycode)
    )
    for feed_key, feed_rows in group_by(
        rows,
        lambda row: (row.client_id, row.dest_file_id, normalize_code(row.companycode)),
    ).items():
        delivered_months = set(map(month, feed_rows))
        last_delivered = current_month = min(delivered_months)
        while current_month < max(delivered_months):
            current_month = date(
                current_month.year + current_month.month // 12,
                current_month.month % 12 + 1,
                1,
            )
            if current_month in delivered_months:
                last_delivered = current_month
            else:
                yield *feed_key, current_month, last_delivered


@model
def reconcile_subledgers(tables):
    file_types = sorted(
        (c for c in tables.master_codes if c.kind == "file_type"),
        key=lambda c: -c.code_id,
    )
    file_type_ids = {
        file_type.short_code: file_type.code_id for file_type in file_types
    }
    rows_by_account = group_by(
        filter_to_latest_files(get_valid_balances(tables)),
        lambda row: (
            row.client_id,
            normalize_code(row.companycode),
            month(row),
            normalize_code(row.account).lstrip("0"),
        ),
    )
    for account_key, rows in rows_by_account.items():
        totals = {
            ledger: sum(amounts(ledger_rows))
            for ledger, ledger_rows in group_by(
                rows, lambda row: row.dest_file_id
            ).items()
        }
        gl_total = totals.get(file_type_ids.get("GLBALS"))
        for ledger in ("APBALS", "ARBALS"):
            if (subledger_total := totals.get(file_type_ids.get(ledger))) is not None:
                status = (
                    "no_gl"
                    if gl_total is None
                    else "agrees" if subledger_total == gl_total else "differs"
                )
                yield *account_key, ledger, subledger_total, gl_total, status


@model
def convert_balances_usd(tables):
    usd_quotes = group_by(
        (quote for quote in quotes(tables) if quote[3] == "USD"),
        lambda quote: (quote[0], quote[2]),
    )
    for row in get_valid_balances(tables):
        as_of_rates = [
            (rate_date, rate)
            for _, rate_date, _, _, rate, _ in usd_quotes[row.client_id, currency(row)]
            if rate_date.replace(day=1) <= month(row)
        ]
        rate_date, rate = (
            (None, 1.0)
            if currency(row) == "USD"
            else as_of_rates[-1] if as_of_rates else (None, None)
        )
        yield row.row_id, currency(row), amount(
            row.ccy1amt
        ), rate_date, rate, rate and float(amount(row.ccy1amt)) * rate


@model
def stream_latest_rates(tables):
    for pair_key, pair_quotes in group_by(
        quotes(tables), lambda quote: (quote[0], quote[2], quote[3])
    ).items():
        _, rate_date, _, _, rate, row = pair_quotes[-1]
        yield *pair_key, rate_date, rate, row.row_id, len(pair_quotes)


@model
def cross_rates(tables):
    for client_day, daily_quotes in group_by(
        quotes(tables), lambda quote: quote[:2]
    ).items():
        edges = {}
        for _, _, source, target, rate, _ in daily_quotes:
            edges[source, target], edges[target, source] = rate, 1 / rate
        usd_rates = {"USD": 1.0}
        frontier = {"USD"}
        distance = 0
        while frontier:
            next_frontier, distance = set(), distance + 1
            for (source, via), rate in sorted(edges.items()):
                if via in frontier and source not in usd_rates:
                    usd_rates[source] = rate * usd_rates[via]
                    next_frontier.add(source)
                    yield *client_day, source, distance, via, usd_rates[source]
            frontier = next_frontier


@model
def profile_columns(tables):
    type_checks = {
        "numeric": lambda text: integer(text) is not None,
        "currency": is_money,
        "date": us_date,
    }
    for feed_key, rows in group_by(
        tables.ledger_rows, lambda row: (row.client_id, row.dest_file_id)
    ).items():
        for name in LEDGER_COLUMNS:
            cells = [getattr(row, name) for row in rows]
            values = [cell for cell in cells if cell is not None]
            lengths = [len(trim(value)) for value in values]
            data_type = next(
                (
                    data_type
                    for data_type, check in type_checks.items()
                    if values and all(map(check, values))
                ),
                "string",
            )
            yield *feed_key, name, len(cells), cells.count(None), lengths.count(0), len(
                set(values)
            ), max(lengths, default=0), all(cells), data_type


@model
def discover_unique_keys(tables):
    candidate_columns = (
        "companycode",
        "account",
        "profitcenter",
        "costcenter",
        "fiscalyear",
        "period",
    )

    def count_distinct(rows, columns):
        return len(
            {
                (row.source_file, *(getattr(row, name) for name in columns))
                for row in rows
            }
        )

    for feed_key, rows in group_by(
        tables.ledger_rows, lambda row: (row.client_id, row.dest_file_id)
    ).items():
        subsets = [
            columns
            for size in range(1, 7)
            for columns in combinations(candidate_columns, size)
        ]
        num_distinct = count_distinct(rows, candidate_columns)
        keys = [
            columns
            for columns in subsets
            if count_distinct(rows, columns) == num_distinct
        ]
        yield from (
            (*feed_key, ",".join(key), len(key))
            for key in keys
            if not any(set(other) < set(key) for other in keys)
        )


@model
def frequent_values(tables):
    counts = Counter(
        (name, getattr(row, name))
        for row in tables.ledger_rows
        for name in LEDGER_COLUMNS
    )
    return [
        (*key, count)
        for key, count in counts.items()
        if key[1] is not None and 100 * count >= len(tables.ledger_rows)
    ]


@model
def near_duplicate_files(tables):
    rows_by_file = group_by(tables.ledger_rows, lambda row: row.source_file)
    row_sets = {
        name: {tuple(getattr(row, column) for column in LEDGER_COLUMNS) for row in rows}
        for name, rows in rows_by_file.items()
    }
    for a, b in combinations(sorted(row_sets), 2):
        if (
            intersection_size := len(row_sets[a] & row_sets[b])
        ) and 5 * intersection_size >= 4 * (
            union_size := len(row_sets[a] | row_sets[b])
        ):
            yield a, b, intersection_size / union_size
