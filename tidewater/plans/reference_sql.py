"""Reference SQL for the reports, written for DuckDB over the same tables.

Each ``sql/<name>.sql`` states what one report returns in plain SQL; the tests
run it next to the Spark job and compare the rows. A file may start with
``-- with: a, b`` to build derived inputs (for example ``silver_sales``) from
the fragment files ``sql/_a.sql`` before the query runs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("tidewater.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("tidewater.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The runnable SQL text of report ``name`` with its derived inputs inlined."""
    text = _read(name).strip().rstrip(";")
    first = text.splitlines()[0]
    if not first.startswith("-- with:"):
        return text
    deps = [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    ctes = ",\n".join(f"{d} AS (\n{_read('_' + d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def with_inputs(sql: str, inputs: list[str]) -> str:
    """``sql`` preceded by the derived inputs ``inputs`` (fragment names)."""
    ctes = ",\n".join(f"{d} AS (\n{_read('_' + d).strip().rstrip(';')}\n)" for d in inputs)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql.strip()}\n)"
