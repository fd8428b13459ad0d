"""Entity descriptions shared by every layer.

An :class:`EntitySpec` names the business key, the business columns in their
declared order and type, and the lineage columns each layer adds.  Every
operator in the package is generic over the spec, so a second keyed entity
(orders, users, ...) reuses the same bronze, silver and gold logic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


# Spark types of the SQL type names used in entity specs.
SQL_TYPES = {
    "bigint": T.LongType,
    "int": T.IntegerType,
    "double": T.DoubleType,
    "string": T.StringType,
    "boolean": T.BooleanType,
    "timestamp": T.TimestampType,
}


@dataclass(frozen=True)
class EntitySpec:
    """Key, business columns and layer metadata of one keyed entity."""

    name: str
    key: str
    # (column name, Spark SQL type name) in declared order; the key is first.
    columns: tuple[tuple[str, str], ...]
    # Columns whose raw text must parse as a number; others keep their text.
    numeric: tuple[str, ...] = ()
    source_col: str = "source_filename"
    added_col: str = "date_added"
    hash_col: str = "hash_value"
    rescued_col: str = "_rescued_data"
    surrogate_col: str = "dim_customer_id"

    @property
    def business(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def attributes(self) -> list[str]:
        return [c for c, _ in self.columns if c != self.key]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    # Layer schemas -----------------------------------------------------
    def bronze_columns(self) -> list[str]:
        return self.business + [self.rescued_col, self.source_col, self.added_col]

    def silver_columns(self) -> list[str]:
        return self.business + [self.source_col, self.added_col, self.hash_col]

    def feed_columns(self) -> list[str]:
        return self.silver_columns() + ["_change_type", "_commit_version", "_commit_timestamp"]

    def gold_columns(self) -> list[str]:
        return [self.surrogate_col] + self.business + [
            self.source_col, "start_date", "end_date", "is_current"]

    def schema(self, layer: str) -> T.StructType:
        types = dict(self.columns)
        types.update({
            self.rescued_col: "string", self.source_col: "string",
            self.added_col: "timestamp", self.hash_col: "string",
            "_change_type": "string", "_commit_version": "bigint",
            "_commit_timestamp": "timestamp", self.surrogate_col: "bigint",
            "start_date": "timestamp", "end_date": "timestamp", "is_current": "boolean",
        })
        cols = {"bronze": self.bronze_columns, "silver": self.silver_columns,
                "change_feed": self.feed_columns, "gold": self.gold_columns}[layer]()
        return T.StructType([T.StructField(c, SQL_TYPES[types[c]]()) for c in cols])

    def required(self, layer: str) -> list[str]:
        """Columns that may never be NULL in a layer table."""
        if layer == "silver":
            return [self.key]
        if layer == "gold":
            return [self.surrogate_col, self.key, "start_date", "is_current"]
        return []


# The customer entity: the columns of the landing CSV files, in header order,
# with the types the silver and gold tables declare.
CUSTOMER = EntitySpec(
    name="customer",
    key="c_custkey",
    columns=(
        ("c_custkey", "bigint"),
        ("c_name", "string"),
        ("c_address", "string"),
        ("c_nationkey", "int"),
        ("c_phone", "string"),
        ("c_acctbal", "double"),
        ("c_mktsegment", "string"),
        ("c_comment", "string"),
        ("c_email", "string"),
    ),
    numeric=("c_custkey", "c_nationkey", "c_acctbal"),
)
