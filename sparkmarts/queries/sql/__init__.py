"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

The statements read the input tables by name and favour clarity over performance.
A `$name` placeholder expands to the statement in `name.sql`, as a subquery.
"""

from importlib.resources import files
from string import Template


def exists(name: str) -> bool:
    """Return whether `name.sql` exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load(name: str) -> str:
    """Load `name.sql` with all references expanded."""
    return expand_references(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(statement: str) -> str:
    """Recursively replace each `$name` placeholder with the named statement as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load(name)})" for name in template.get_identifiers()}
    )
