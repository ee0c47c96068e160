"""Reference DuckDB SQL that defines the expected result of each query for the tests.

Each statement lives in ``sql/<name>.sql`` in its query's package and reads the raw logs as tables. It
is written for readability rather than scale. A first line ``-- uses: a, b`` declares the other
statements it depends on.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def spec_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def spec_sql(name: str) -> str:
    """Return the named statement with its dependencies inlined."""
    return standalone_sql(spec_files()[name].read_text())


def standalone_sql(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    files, dependencies = spec_files(), {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.lstrip().partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for name in (
                first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                collect_dependencies(files[name].read_text())
                dependencies.setdefault(name, files[name].read_text())

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
