"""Reference SQL, in DuckDB's dialect, defining each query's expected result. The tests compare the two.

Each statement is stored in the ``sql`` folder next to its query and named after the query function.
A ``${name}`` placeholder expands to another statement or a shared fragment.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            placeholder: f"(\n{statement(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )
