"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA

# The operators' output and intermediate column names, which may collide with input columns.
CLASHING_NAMES = """
    row hash size first root fingerprint component_id kept keep_id n_tokens start position shard
    score predicted label group word sums matches contaminated path budget epoch weight kind spans
""".split()


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for document DataFrames with all colliding column names and a dotted one."""

    def build_documents(rows, schema=DOCS_SCHEMA):
        extra_columns = dict.fromkeys([*CLASHING_NAMES, "odd.name"], F.lit("mine"))
        return table(schema, rows).withColumns(extra_columns)

    return build_documents
