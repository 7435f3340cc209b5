"""Reference implementations of the queries in plain DuckDB SQL.

The statements are used to test the Spark queries and share no code with them. They favour clarity
over performance. Each is stored in a ``sql`` folder next to its query, reads the input tables as
views, and declares its dependencies in a ``-- needs:`` line.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.*)$", re.MULTILINE)


def load_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Return the named statement as a single query, with its dependencies prepended as CTEs."""
    folders = [*_PACKAGE_DIR.glob("*/sql"), *extra_folders]
    paths = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
