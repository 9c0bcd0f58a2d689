import os

import pytest

from ledgersieve.llm.queries import SCHEMAS
from ledgersieve.operators.staging import create_local_table


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no folder of tokenizers"
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema or corpus table name. Missing values are null."""

    def create_df(rows, schema):
        schema = SCHEMAS.get(schema, schema)
        columns = create_local_table(spark, [], schema).columns
        return create_local_table(
            spark, [dict(zip(columns, row)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(list(enumerate(texts)), "documents")
