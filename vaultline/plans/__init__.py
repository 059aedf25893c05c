"""Report and analysis plans built from the operators.

Some plans ship a plain-SQL statement of what they return (`<name>.sql`
beside the code, over tables named like the sources). They document the
result independently of the Spark plan and the test-suite checks one
against the other.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of what plan `name` returns, for a second opinion."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
