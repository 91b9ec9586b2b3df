"""DuckDB SQL stating the exact result of the jobs whose output is fully determined.

Each file is named after the job it states and reads the feed tables under
their own names. The tests run it against the same Parquet files and compare
multisets of rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
