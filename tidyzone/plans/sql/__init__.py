"""Expected-result SQL (DuckDB dialect) stating what several reports return.

Each file is named for what it computes and reads the raw tables as views named after
them (``venta``, ``producto``...).  A file may start from curated tables: a line such as
``-- uses: sales, customers`` makes :func:`load` prepend their own SQL.
"""

from __future__ import annotations

from importlib import resources


def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


#: Curated tables that a file may start from, and the files that state them.
CURATED = {
    "sales": "curated_sales",
    "customers": "curated_customers",
    "products": "curated_products",
    "branches": "curated_branches",
    "employees": "curated_employees",
    "calendar": "curated_calendar",
    "channels": "curated_channels",
}


def _body(sql: str) -> str:
    lines = sql.strip().rstrip(";").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def compose(sql: str) -> str:
    """``sql`` without comments, with the curated tables that its ``-- uses:`` line names."""
    used = [line.split(":")[1] for line in sql.splitlines() if line.startswith("-- uses:")]
    tables = [f"{name.strip()} AS ({_body(text(CURATED[name.strip()]))})" for part in used for name in part.split(",")]
    body = _body(sql)
    if not tables:
        return body
    if body.upper().startswith("WITH "):
        return f"WITH {', '.join(tables)},\n{body[5:]}"
    return f"WITH {', '.join(tables)}\n{body}"


def load(name: str) -> str:
    """The SQL of the file ``name``, ready to run."""
    return compose(text(name))
