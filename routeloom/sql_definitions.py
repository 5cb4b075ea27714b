"""Reference SQL definitions of the query results, run in DuckDB against the input tables.

Each package has one file per result in its `sql` directory. They are written for clarity, not for
scale, and the tests validate the Spark jobs against them. A `-- uses: a, b` line declares
dependencies on other files, which the statement references as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def definition_names() -> list[str]:
    return list(_load_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained statement for `name`, with its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _load_definitions()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ] + [name]
