"""Run one named query and write its result as Parquet.

    python -m quadrat <query> <tables-folder> <output-folder>
    python -m quadrat --list
"""

from __future__ import annotations

import inspect
import sys

from quadrat.plans import queries


def named_queries() -> dict:
    """The public query functions of :mod:`quadrat.plans.queries`, by name."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str]) -> None:
    available = named_queries()
    if argv[:1] == ["--list"]:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if len(argv) != 3 or argv[0] not in available:
        raise SystemExit("usage: python -m quadrat <query> <tables-folder> <output-folder> | --list")
    from quadrat.session import build_session
    spark = build_session(app_name=f"quadrat-{argv[0]}")
    available[argv[0]](spark, argv[1]).write.mode("overwrite").parquet(argv[2])


def cli() -> None:
    main(sys.argv[1:])


if __name__ == "__main__":
    cli()
