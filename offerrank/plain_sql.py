"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each query lives in the `sql` directory of its job's package. Tests compare the Spark output
against these queries. A `${name}` placeholder expands to the query with that name.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def render_sql(name: str, search_dir: Path = PACKAGE_DIR) -> str:
    """Load the query `name` and recursively inline the queries it references as subqueries."""
    (path,) = search_dir.glob(f"*/sql/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{render_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
