"""Reference definitions of the queries in DuckDB SQL.

A definition is written for clarity, with self-joins and whole-table windows, and shares no logic
with the Spark plan. It documents the query under the default rules as of 2024-02-01 18:00 UTC, and
serves as an independent test oracle. The input tables are views under their stored names.

A definition can read another as a table by declaring it in a line that starts with ``-- uses:``.
A ``$name`` placeholder expands to one of the lists below, or else to the SQL of that definition.
"""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable
from string import Template

from ringrank.config import TEST_PREP_SUBJECTS
from ringrank.operators.features import FEATURES, NUMERIC_FEATURES

_SQL_PACKAGES = ("ringrank.plans", "ringrank.jobs", "ringrank.training")
_USES_DIRECTIVE = "-- uses:"
_SQL_LIST_PLACEHOLDERS = {
    "features": ", ".join(FEATURES),
    "numeric_features": ", ".join(NUMERIC_FEATURES),
    "numeric_feature_names": ", ".join(map(repr, NUMERIC_FEATURES)),
    "test_prep_subjects": ", ".join(map(repr, TEST_PREP_SUBJECTS)),
}


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a SQL definition."""
    return _find_sql_file(name) is not None


def sql_definition(name: str) -> str:
    """Return the self-contained SQL statement for the query ``name``."""
    return prepend_definitions(_render_sql(name))


def prepend_definitions(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _parse_dependencies(sql):
            if name not in dependencies:
                definition = _render_sql(name)
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _parse_dependencies(sql: str) -> list[str]:
    lines = (line.strip() for line in sql.splitlines())
    name_lists = (
        line.removeprefix(_USES_DIRECTIVE).split(",")
        for line in lines
        if line.startswith(_USES_DIRECTIVE)
    )
    return [name.strip() for names in name_lists for name in names]


def _find_sql_file(name: str) -> Traversable | None:
    paths = (
        resources.files(package) / "sql" / f"{name}.sql" for package in _SQL_PACKAGES
    )
    return next((path for path in paths if path.is_file()), None)


def _render_sql(name: str) -> str:
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise FileNotFoundError(f"{name} has no SQL definition")
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.substitute(
        {
            key: _SQL_LIST_PLACEHOLDERS.get(key) or _render_sql(key)
            for key in template.get_identifiers()
        }
    )
