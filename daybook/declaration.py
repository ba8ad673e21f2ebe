"""Feed declarations: schema, validation rules, key and deduplication order.

All loads, streams and reports are driven by a declaration, so adding a feed requires no new job.
Declarations are validated on construction, before any data can be written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from daybook import columns


class DeclarationError(ValueError):
    """A feed's declaration is incomplete or inconsistent with its schema."""


@dataclass(frozen=True)
class Rule:
    """A named validation rule on typed columns. A row fails unless ``test`` evaluates to true."""

    name: str
    columns: tuple[str, ...]
    test: Callable[..., Column]

    def holds(self) -> Column:
        """Return a non-null boolean column indicating whether the row passes the rule."""
        return self.test(*map(col, self.columns)).eqNullSafe(True)


def required(column: str) -> Rule:
    """Build a rule requiring the column to be non-null. Empty strings pass."""
    return Rule(column, (column,), isnotnull)


def at_least(column: str, minimum: int | float) -> Rule:
    """Build a rule requiring the column to be non-null and at least ``minimum``."""
    return Rule(column, (column,), lambda value: value >= minimum)


def extend_schema(schema: StructType, extra_columns: dict[str, DataType]) -> StructType:
    """Return a copy of the schema with the extra columns appended."""
    return StructType(
        [
            *schema,
            *(
                StructField(name, data_type)
                for name, data_type in extra_columns.items()
            ),
        ]
    )


@dataclass(frozen=True, kw_only=True)
class Feed:
    """Base class for feed declarations. ``name`` also names the feed's directories and tables."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        if not self.key:
            raise DeclarationError(f"feed {self.name!r} declares no key")
        missing = sorted(set(self._named_columns()) - set(self.schema.names))
        if missing:
            raise DeclarationError(
                f"feed {self.name!r} names columns its schema lacks: {missing}"
            )
        reserved = sorted(
            columns.RESERVED_COLUMNS.intersection(map(str.lower, self.schema.names))
        )
        if reserved:
            raise DeclarationError(
                f"feed {self.name!r} uses names that the loads add: {reserved}"
            )

    def _check_are_times(self, *names: str) -> None:
        for name in names:
            if not isinstance(self.schema[name].dataType, TimestampType):
                raise DeclarationError(
                    f"feed {self.name!r} must declare {name} as a timestamp"
                )

    def _named_columns(self) -> list[str]:
        return [*self.key, *(column for rule in self.rules for column in rule.columns)]

    def check_key_is_required(self) -> None:
        """Raise unless every key column is required, since null keys never match in a join."""
        if not all(required(column) in self.rules for column in self.key):
            raise DeclarationError(
                f"feed {self.name!r} must require its key {self.key}"
            )

    def is_valid(self) -> Column:
        """Return a non-null boolean column indicating whether a typed row passes every rule."""
        condition = lit(True)
        for rule in self.rules:
            condition &= rule.holds()
        return condition

    def failed_rules(self) -> Column:
        """Return the comma-separated names of the rules a typed row fails, in declaration order."""
        return concat_ws(",", *(when(~rule.holds(), rule.name) for rule in self.rules))

    @property
    def text_schema(self) -> StructType:
        """The source columns as delivered, all typed as strings."""
        return extend_schema(
            StructType(), dict.fromkeys(self.schema.names, StringType())
        )

    @property
    def raw_schema(self) -> StructType:
        """The raw string columns plus the snapshot date and source file."""
        provenance_columns = {
            columns.SNAPSHOT_DATE: DateType(),
            columns.SOURCE_FILE: StringType(),
        }
        return extend_schema(self.text_schema, provenance_columns)

    @property
    def bronze_schema(self) -> StructType:
        """The raw string columns plus the corrupt record column and all provenance columns."""
        return extend_schema(
            self.text_schema,
            {
                columns.CORRUPTED: StringType(),
                columns.SOURCE_FILE: StringType(),
                columns.INGESTED_AT: TimestampType(),
                columns.SNAPSHOT_DATE: DateType(),
            },
        )

    @property
    def quarantine_schema(self) -> StructType:
        """The typed columns plus the snapshot date and failed rule names."""
        return extend_schema(
            self.schema,
            {columns.SNAPSHOT_DATE: DateType(), columns.FAILED_RULES: StringType()},
        )


@dataclass(frozen=True, kw_only=True)
class EventFeed(Feed):
    """An incremental feed whose drops contain new events.

    Rows are deduplicated by key, keeping the greatest by ``order`` and breaking ties on the
    remaining columns in schema order. ``event_time`` names the event timestamp column.
    """

    order: tuple[str, ...]
    event_time: str

    def __post_init__(self) -> None:
        super().__post_init__()
        self._check_are_times(self.event_time)

    def _named_columns(self) -> list[str]:
        return [*super()._named_columns(), *self.order, self.event_time]

    @property
    def silver_schema(self) -> StructType:
        """The typed columns plus the event date and snapshot date."""
        return extend_schema(
            self.schema,
            {columns.EVENT_DATE: DateType(), columns.SNAPSHOT_DATE: DateType()},
        )


@dataclass(frozen=True, kw_only=True)
class DimensionFeed(Feed):
    """A feed of full snapshots, stored as an SCD Type 2 history of the ``tracked`` columns.

    A row's effective time is the first non-null value among its ``change_time`` columns.
    """

    tracked: tuple[str, ...]
    change_time: tuple[str, ...]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.check_key_is_required()
        self._check_are_times(*self.change_time)
        if not any(required(column) in self.rules for column in self.change_time):
            raise DeclarationError(
                f"feed {self.name!r} must require one of {self.change_time}"
            )

    def _named_columns(self) -> list[str]:
        return [*super()._named_columns(), *self.tracked, *self.change_time]

    @property
    def silver_schema(self) -> StructType:
        """The typed columns plus the SCD Type 2 validity columns."""
        return extend_schema(
            self.schema,
            {
                columns.VALID_FROM: TimestampType(),
                columns.VALID_TO: TimestampType(),
                columns.IS_CURRENT: BooleanType(),
            },
        )
