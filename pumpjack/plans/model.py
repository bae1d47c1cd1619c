"""A model is a function from DataFrames to a DataFrame, together with what is known about its result."""

from __future__ import annotations

import ast
import inspect
import textwrap
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from pumpjack.operators.checks import WARN, Rule
from pumpjack.sources.feed import Feed, Staged
from pumpjack.storage.layout import Layout


@dataclass(frozen=True)
class ForeignKey:
    """A test that a column's values are keys of another model or source.

    The column is the table's own, or that of `child`: an input whose reference the table does not show.
    With `if_stored`, the test runs only in builds that store the parent, which is too costly to compute for it.
    """

    column: str
    parent: Staged | Model
    severity: str = WARN
    child: Model | None = None
    if_stored: bool = False

    @property
    def rule(self) -> str:
        """The name under which the test is reported."""
        return f"{self.column}_exists"


@dataclass(frozen=True)
class Origin:
    """Where each row of a lookup comes from, so that loads need neither compute nor compare all of them.

    Attributes:
        records: The row is made from the one of these whose id is its key.
        parents: Columns of that record, each with the records that it names and that the row also draws on.
    """

    records: Staged
    parents: Mapping[str, Staged] = field(default_factory=dict)

    @property
    def inputs(self) -> list[Staged]:
        """The records and their parents."""
        return [self.records, *self.parents.values()]


@dataclass(frozen=True)
class Incremental:
    """How a stored table follows its feed, so that it always equals a full rebuild.

    Attributes:
        facts: The input whose changes drive the loads.
        lookups: For every other input, the raw fact columns that refer to its key (a tuple for a
            composite key). Facts are reloaded when a row they refer to appears, changes or goes;
            an input without such columns never causes that.
        scope: For a table whose rows each draw on several facts: the table's columns that name such a
            group, with the SQL that gives them for a raw fact. Touched groups are recomputed whole.
        scope_day: The one of those columns that is the day by which the feed's staged table is laid out, if any is.
        on_schema_change: `sync` backfills the table when the model's columns change, and `fail` refuses the load.
        revision: Raise it to backfill after changing a helper or constant. Edits of the models themselves are noticed.
        update_columns: For a table that keeps rows as they were first loaded, and so is no rebuild's equal: the
            columns that a newer version of a fact overwrites. The table must have the fact's `synced_at`.
    """

    facts: Staged
    lookups: Mapping[Staged | Model, Sequence[str | tuple[str, ...]]] = field(
        default_factory=dict
    )
    scope: Mapping[str, str] | None = None
    scope_day: str | None = None
    on_schema_change: str = "sync"
    revision: int = 1
    update_columns: Sequence[str] | None = None

    @property
    def origins(self) -> dict[Model, Origin]:
        """The lookups that pass on the changes of their own records."""
        models = [
            node
            for node, referring in self.lookups.items()
            if referring and isinstance(node, Model)
        ]
        return {node: node.origin for node in models if node.origin}

    @property
    def compared(self) -> list[Staged | Model]:
        """The lookups whose changes are found by comparing all their rows."""
        return [
            node
            for node, referring in self.lookups.items()
            if referring and node not in self.origins
        ]

    @property
    def followed(self) -> list[Staged]:
        """All records whose arrivals a load takes."""
        return [
            self.facts,
            *(records for origin in self.origins.values() for records in origin.inputs),
        ]


@dataclass(frozen=True, eq=False, repr=False)
class Model:
    """A named transformation. Calling it applies the transformation to DataFrames of your own.

    Attributes:
        inputs: Where the positional arguments come from. Keyword-only arguments come from the settings.
        key: The columns that identify a row. Their uniqueness is tested whenever the model is stored.
        purpose: What the result is, in a sentence.
        checks: Further tests of the stored table.
        origin: For a lookup that grows with its facts: the records that each of its rows is made from.
        partitions_of: A raw table each of whose partitions gets a folder, even if no row of it is left.
        shared: Whether a build that needs this view more than once should compute it only once.
        stored_apart: Whether this view only stacks its inputs, each of which is a table of its own.
        after: Tables that must pass their tests first, when they are part of the same build.
    """

    name: str
    transform: Callable[..., DataFrame]
    inputs: Sequence[Node]
    key: Sequence[str] = ()
    purpose: str = ""
    layout: Layout = Layout()
    checks: Sequence[Rule | ForeignKey] = ()
    incremental: Incremental | None = None
    origin: Origin | None = None
    partitions_of: Feed | None = None
    shared: bool = False
    stored_apart: bool = False
    after: Sequence[Model] = ()

    def __post_init__(self) -> None:
        unfollowed = set()
        if self.incremental:
            unfollowed |= (
                set(_side_inputs(self, self.incremental.facts))
                - self.incremental.lookups.keys()
            )
        if self.origin:
            traceable = {
                records for records in self.origin.inputs if records.feed.marker
            }
            unfollowed |= {
                node for node in lineage(self.inputs) if isinstance(node, Staged)
            } - traceable
        if unfollowed:
            raise ValueError(
                f"{self.name} would miss changes of {sorted(node.name for node in unfollowed)}"
            )

    def __call__(self, *frames: DataFrame, **settings: Any) -> DataFrame:
        return self.transform(*frames, **settings)

    def __repr__(self) -> str:
        return f"Model({self.name})"

    @property
    def setting_names(self) -> list[str]:
        """The settings that the transformation takes."""
        return inspect.getfullargspec(self.transform).kwonlyargs

    @property
    def stored_parts(self) -> Sequence[Model]:
        """The tables that hold its rows."""
        return self.inputs if self.stored_apart else [self]

    @property
    def logic(self) -> str:
        """The transformation's statements without comments or layout; its name if it has no source of its own."""
        try:
            [function] = ast.parse(
                textwrap.dedent(inspect.getsource(self.transform))
            ).body
            return ast.unparse(
                function.body[1:] if ast.get_docstring(function) else function.body
            )
        except (OSError, SyntaxError, TypeError):
            return self.name

    def references(self, stored: Collection[Model] = ()) -> list[ForeignKey]:
        """The foreign keys to test in a run that stores these tables."""
        keys = [check for check in self.checks if isinstance(check, ForeignKey)]
        return [key for key in keys if key.parent in stored or not key.if_stored]


Node = Feed | Staged | Model


def model(
    *inputs: Node, **properties: Any
) -> Callable[[Callable[..., DataFrame]], Model]:
    """Declare a function as a model over these inputs; `properties` are those of `Model`."""

    def declare(transform: Callable[..., DataFrame]) -> Model:
        purpose = (transform.__doc__ or "").partition("\n")[0]
        return Model(
            transform.__name__, transform, inputs, purpose=purpose, **properties
        )

    return declare


def inputs_of(node: Node) -> Sequence[Node]:
    """What a node is computed from."""
    if isinstance(node, Model):
        return node.inputs
    return [node.feed] if isinstance(node, Staged) else []


def lineage(
    targets: Iterable[Node], parents: Callable[[Node], Iterable[Node]] = inputs_of
) -> list[Node]:
    """The targets and everything above them, each once and after all of its parents."""
    ordered: dict[Node, None] = {}

    def visit(node: Node) -> None:
        if node not in ordered:
            for parent in parents(node):
                visit(parent)
            ordered[node] = None

    for target in targets:
        visit(target)
    return list(ordered)


def _side_inputs(node: Node, facts: Staged) -> Iterator[Node]:
    for parent in inputs_of(node):
        if facts not in lineage([parent]):
            yield parent
        elif parent != facts:
            yield from _side_inputs(parent, facts)
