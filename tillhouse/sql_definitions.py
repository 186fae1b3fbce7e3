"""Reference SQL queries that define the expected results of the Spark jobs in tests.

Each is a DuckDB query in a `sql` directory next to the code it describes. Within a query, a
`{name}` placeholder expands to the definition of that name, as a subquery.
"""

import re
from pathlib import Path


class SqlDefinitions:
    """A registry of the SQL files in this package and any extra directories, keyed by file stem."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._paths = {
            path.stem: path for root in search_dirs for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def query(self, name: str) -> str:
        """Return a self-contained query over the input tables, with all placeholders expanded."""
        template = self._paths[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: f"(\n{self.query(match[1])})", template
        )
