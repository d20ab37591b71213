"""Each exactly defined query, stated a second time as DuckDB SQL over views of the input tables.

The statements lie in the ``sql`` folder beside the query's code. They share no logic with it, so
the tests use them as an independent check. ``${name}`` stands for another file, as a subquery.
"""

import re
from importlib import resources

_PACKAGES = ("pricewright.plans", "pricewright.streaming")


def load_sql(name: str) -> str:
    """The complete statement in ``<name>.sql``."""
    for package in _PACKAGES:
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            text = file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", text
            )
    raise KeyError(f"There is no SQL for {name}.")
