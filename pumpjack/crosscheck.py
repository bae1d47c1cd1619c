"""Assemble DuckDB reference queries that define each model's expected output independently of the Spark code.

Each `.sql` file defines a relation named after the file. Lines of the form `-- uses: a, b` declare
its dependencies on other files.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


class SqlLibrary:
    """Registry of the SQL files in this package and in any additional folders."""

    def __init__(self, *folders: Path) -> None:
        paths = [
            path
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        ]
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query over the raw tables, with the relation's dependencies inlined as CTEs."""
        dependencies: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            relation = pending.pop()
            directives = [
                line.removeprefix(USES_DIRECTIVE)
                for line in self._texts[relation].splitlines()
                if line.startswith(USES_DIRECTIVE)
            ]
            dependencies[relation] = " ".join(directives).replace(",", " ").split()
            pending += [
                dependency
                for dependency in dependencies[relation]
                if dependency not in dependencies
            ]
        ctes = [
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in TopologicalSorter(dependencies).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
