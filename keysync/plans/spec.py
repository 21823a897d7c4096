"""Declarative description of one synchronized entity."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.functions import extract_parenthesized, first_token, fold, keep_digits, truncate
from keysync.sources.tables import Catalog

LOOKUP = "lookup"
ASSET = "asset"


@dataclass(frozen=True)
class FieldSpec:
    """A compared field. Both sides carry it under `name` (the API's field name).

    Rules run in a fixed order on each side: cut to `cut` characters, fold
    (NULL as '', outer white space removed, ASCII upper-case), keep digits,
    extract the parenthesized code (right side only), take the first token.
    """

    name: str
    cut: int | None = None
    digits: bool = False
    parenthesized_right: bool = False
    token: bool = False

    def folded(self, value: Column, side: str) -> Column:
        v = F.coalesce(value, F.lit(""))
        if self.cut is not None:
            v = truncate(v, self.cut)
        v = fold(v)
        if self.digits:
            v = keep_digits(v)
        if self.parenthesized_right and side == "right":
            v = extract_parenthesized(v)
        if self.token:
            v = first_token(v)
        return v


@dataclass(frozen=True)
class EntitySpec:
    """One entity: how to read its left rows, which API collection is its right
    side, which fields are compared and where its changes are sent.

    `left` maps a Catalog to rows in the API's column names (at least `code`
    and `description`, plus every compared field). `left_order` names the
    columns that pick the surviving row when several share a key (largest
    wins). `native` names the left table's own columns carried for writes, and
    `sent` left columns that aren't compared but go to the API with new rows.
    A plan that deletes more than `max_delete_share` of the entity's left keys
    is withheld for review.
    """

    name: str
    kind: str
    route: str
    left: Callable[[Catalog], DataFrame]
    left_order: tuple[str, ...]
    fields: tuple[FieldSpec, ...] = ()
    right_entity: str | None = None
    record_schema: T.StructType | None = None
    insert_drop: tuple[str, ...] = ("tblcode", "parentcode", "siteid", "dropped")
    truncate_on_insert: tuple[str, ...] = ()
    target: str | None = None
    native: tuple[str, ...] = field(default=())
    target_scope: Callable[[], Column] | None = None
    target_code: Callable[[], Column] | None = None
    write_columns: tuple[tuple[str, str], ...] = ()
    native_code: Callable[[Column], Column] | None = None
    insert_constants: tuple[tuple[str, object], ...] = ()
    generated: tuple[str, ...] = ()
    reset_on_insert: tuple[str, ...] = ()
    sent: tuple[str, ...] = ()
    max_delete_share: float = 0.05

    @property
    def writable(self) -> bool:
        """Whether plans of this entity can be applied to its ERP table."""
        return self.target is not None and self.target_code is not None and bool(self.write_columns)

    def code_of_target(self) -> Column:
        """The shared code of a row of the ERP table (before key normalization)."""
        return self.target_code() if self.target_code else F.col("code")

    def scope_of_target(self) -> Column:
        """Rows of the ERP table that belong to this entity."""
        return self.target_scope() if self.target_scope else F.lit(True)

    def to_native_code(self, shared: Column) -> Column:
        """The ERP code for a shared (API) code: the inverse of the read-time key encoding."""
        return self.native_code(shared) if self.native_code else shared

    @property
    def collection(self) -> str:
        return self.right_entity or self.name

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def validate(self, left_columns: list[str]) -> list[str]:
        """Problems that would stop this spec from running over the given left columns."""
        needed = ["code", "description", *self.field_names, *self.left_order]
        return [f"left rows lack column {c!r}" for c in needed if c not in left_columns]
