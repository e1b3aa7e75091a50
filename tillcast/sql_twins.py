"""DuckDB SQL equivalents of the queries, using their default arguments.

Each `.sql` file is stored next to the corresponding code and named after its result. The SQL
favors readability over performance. A file can select from other files by declaring them as
dependencies on a `-- uses:` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_equivalents() -> dict[str, str]:
    """Return all SQL queries by name, with their dependencies inlined as CTEs."""
    queries = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in files("tillcast").iterdir()
        if package.is_dir()
        for path in package.iterdir()
        if path.name.endswith(".sql")
    }
    return {name: _inline_dependencies(name, queries) for name in sorted(queries)}


def _inline_dependencies(name: str, queries: dict[str, str]) -> str:
    cte_names = dict.fromkeys(_steps(name, queries))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{queries[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str, queries: dict[str, str]) -> list[str]:
    deps = [
        dep for line in _USES_PATTERN.findall(queries[name]) for dep in line.split(", ")
    ]
    return [cte_name for dep in deps for cte_name in _steps(dep, queries)] + [name]
