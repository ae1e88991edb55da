"""Reference SQL definitions of the Spark jobs, in the DuckDB dialect.

They live in the ``sql`` directory of each job's package and favor clear correctness over performance.
Tests compare the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def definition_names() -> set[str]:
    """Return the names of all definitions, including those used only as dependencies."""
    return set(_SQL_FILES)


def definition(name: str) -> str:
    """Build a self-contained query over the views ``frontend_logs``, ``reservation_blobs`` and ``report_logs``."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text()})"
        for cte in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    deps = re.findall(
        r"\w+",
        " ".join(
            re.findall(r"^-- uses:(.*)$", _SQL_FILES[name].read_text(), re.MULTILINE)
        ),
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependency_order(dep)), name]
        )
    )
