"""Column names, roles and declared schemas of the payment tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def numbered_columns(
    prefix: str, first: int, last: int, digits: int = 1
) -> tuple[str, ...]:
    """Generate column names: ``numbered_columns("id_", 1, 2, digits=2)`` gives ``id_01, id_02``."""
    return tuple(f"{prefix}{number:0{digits}d}" for number in range(first, last + 1))


KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
PRODUCT = "ProductCD"
CARD = "card1"
NON_FEATURES = (KEY, TIME, LABEL)

SPLITS = ("train", "test")
INPUT_TABLES = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
)

CARD_COLUMNS = numbered_columns("card", 1, 6)
ADDRESSES = ("addr1", "addr2")
EMAIL_DOMAINS = ("P_emaildomain", "R_emaildomain")
MATCH_FLAGS = numbered_columns("M", 1, 9)
RANKINGS = numbered_columns("V", 116, 120)
IDENTITY_MEASUREMENTS = numbered_columns("id_", 1, 11, digits=2)
IDENTITY_CATEGORIES = (*numbered_columns("id_", 12, 38), "DeviceType", "DeviceInfo")

# Columns treated as categorical regardless of their data type.
CATEGORICAL = (
    PRODUCT,
    *CARD_COLUMNS,
    *ADDRESSES,
    *EMAIL_DOMAINS,
    *MATCH_FLAGS,
    *IDENTITY_CATEGORIES,
)

_PAYMENT_COLUMNS = (
    TIME,
    AMOUNT,
    PRODUCT,
    *CARD_COLUMNS,
    *ADDRESSES,
    *numbered_columns("dist", 1, 2),
    *EMAIL_DOMAINS,
    *numbered_columns("C", 1, 14),
    *numbered_columns("D", 1, 15),
    *MATCH_FLAGS,
    *numbered_columns("V", 1, 120),
)

# The first pattern that fully matches a column name determines its type. Numeric suffixes are
# open-ended, so files with additional engineered columns need no change here.
_TYPE_BY_NAME_PATTERN = (
    (r"TransactionID|TransactionDT|card1", LongType()),
    (r"isFraud", IntegerType()),
    (
        r"ProductCD|card4|card6|[PR]_emaildomain|M\d+|DeviceType|DeviceInfo",
        StringType(),
    ),
    (r"id_(12|15|16|23|27|28|29|30|31|33|34|35|36|37|38)", StringType()),
    (r"TransactionAmt|(card|addr|dist|C|D|V|id_)\d+", DoubleType()),
)


def declared_type(name: str) -> DataType:
    """Return the declared type of a payment column. Unrecognized columns default to string."""
    for pattern, data_type in _TYPE_BY_NAME_PATTERN:
        if re.fullmatch(pattern, name):
            return data_type
    return StringType()


def declared_schema(columns: Iterable[str]) -> StructType:
    """Build a schema from the declared types of ``columns``."""
    return StructType([StructField(name, declared_type(name)) for name in columns])


SCHEMAS = {
    "train_transaction": declared_schema((KEY, LABEL, *_PAYMENT_COLUMNS)),
    "train_identity": declared_schema(
        (KEY, *IDENTITY_MEASUREMENTS, *IDENTITY_CATEGORIES)
    ),
    "test_transaction": declared_schema((KEY, *_PAYMENT_COLUMNS)),
    "test_identity": declared_schema(
        (KEY, *IDENTITY_MEASUREMENTS, *IDENTITY_CATEGORIES)
    ),
}
# Columns that must be present and non-null in each input table.
REQUIRED_COLUMNS = {
    name: [column for column in schema.names if column in NON_FEATURES]
    for name, schema in SCHEMAS.items()
}


def feature_names(columns: Iterable[str]) -> list[str]:
    """Return the feature columns: all except the key, time and label."""
    return [name for name in columns if name not in NON_FEATURES]
