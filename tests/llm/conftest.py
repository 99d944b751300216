"""Document DataFrame fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import lit

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "Result",
        "salt",
        "hash",
        "count",
        "item",
        "place",
        "term",
        "bucket",
        "draw",
    ),
    *(
        "set_id",
        "head",
        "content",
        "regions",
        "votes",
        "toxic",
        "digest",
        "payload",
        "a.b",
    ),
    *(
        "score",
        "lang_pred",
        "spans",
        "overlaps",
        "fingerprint",
        "removed_chunks",
        "length",
    ),
)


@pytest.fixture(scope="session")
def with_clashes():
    """Add a column with the literal "extra" for each conflicting column name."""
    return lambda df: df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def documents(table, with_clashes):
    """Build a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return lambda rows: with_clashes(
        table("doc_id long, text string", list(rows)).coalesce(2)
    )
