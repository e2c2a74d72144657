"""Table specifications: one frozen description per lake table drives its cleaning,
its curated files and its warehouse DDL, so the three can never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SPARK_TYPES = {
    "date": "date",
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(18,2)",
    "double": "double",
    "string": "string",
}


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes one curated table.

    Steps run in this order: drop empty columns -> remove exact repeats (on the raw text)
    -> rename -> blanks to NULL -> canonical spellings -> trim and upper-case -> parse types
    -> repair outliers -> impute -> select the declared columns.
    """

    name: str
    warehouse_name: str
    columns: tuple[tuple[str, str], ...]
    renames: tuple[tuple[str, str], ...] = ()
    dedup: bool = False
    drop_empty: bool = False
    blanks: bool = False
    aliases: tuple[tuple[str, str], ...] = ()
    trim_upper: tuple[str, ...] = ()
    segment: str | None = None
    repair: tuple[str, ...] = ()
    impute: tuple[str, ...] = ()
    partition_by: str | None = None
    key: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    def spark_type(self, column: str) -> str:
        return SPARK_TYPES[self.types[column]]

    def ddl_columns(self) -> str:
        """``name type, ...`` of the non-partition columns, in file order."""
        return ", ".join(
            f"`{c}` {self.spark_type(c)}" for c in self.column_names if c != self.partition_by
        )


@dataclass(frozen=True)
class SpellingList:
    """Exact spellings of a text column of a curated table that mean one canonical value."""

    table: str
    column: str
    spellings: tuple[str, ...]
    canonical: str
