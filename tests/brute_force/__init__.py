"""Brute-force, pure-Python reference models of the queries that share no logic with the library.

Each model takes the tables as lists of rows and returns the expected rows as tuples.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable


def model(function: Callable) -> Callable:
    """Mark a function as the reference model for the query of the same name."""
    function.is_model = True
    return function


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
