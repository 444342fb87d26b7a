"""Reference SQL, in DuckDB's dialect, that defines the expected results of the named queries in tests.

Each package keeps its statements in its ``sql`` folder, one file per result. They reference the datasets in a data
folder by name. A line such as ``-- uses: a, b`` declares other SQL files that a statement queries as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def load_expected_sql() -> dict[str, str]:
    """Return every statement keyed by file stem, with its dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte_name
                for dep in direct_deps
                for cte_name in [*resolve_dependencies(dep), dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{_USES_PATTERN.sub('', sql_by_name[cte_name])})"
            for cte_name in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
