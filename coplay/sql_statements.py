"""Load the ``.sql`` files that reproduce job results in DuckDB.

Each file contains one SELECT statement and is named after the result it computes. A statement can
read the raw tables or reference other statements by name.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


class SqlStatements:
    """SQL statements found under the given directories, keyed by file stem."""

    def __init__(self, *directories: Path) -> None:
        files = (
            file
            for directory in directories
            for file in sorted(directory.rglob("*.sql"))
        )
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        return self._texts[name]

    def inputs(self, name: str) -> list[str]:
        """Return a statement's transitive dependencies in topological order."""
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self[name])
        direct_deps = [
            table
            for table in dict.fromkeys(referenced_tables)
            if table in self and table != name
        ]
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in [*self.inputs(direct_dep), direct_dep]
            )
        )

    def standalone(self, name: str) -> str:
        """Build a self-contained query over the raw tables, with dependencies included as CTEs."""
        ctes = [
            f"{cte_name} AS MATERIALIZED (\n{self[cte_name]})"
            for cte_name in [*self.inputs(name), name]
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
