"""Command line: run an analysis over a folder of tables, or a file-to-file job.

    python -m ratelens query movie_rating_stats --tables /data/ratings --out /data/out/stats
    python -m ratelens job movie_rating_report --rating_paths r1.txt r2.txt \\
        --movie_path movies.txt --out_path /data/out/report

Under ``spark-submit`` the active session (and its cluster settings) is used; run
directly, a local session is started. Query results are written as Parquet to a new
folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratelens import building_blocks, runners
from ratelens.plans import jobs
from ratelens.session import submitted_session

JOBS = {name: fn for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and name.endswith(("_report", "_job"))
        and getattr(fn, "__module__", "") == jobs.__name__}
QUERIES = {name: fn for module in (runners, building_blocks) for name, fn in vars(module).items()
           if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
           and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def _job_parser(sub, name, fn) -> None:
    p = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else None)
    for param in list(inspect.signature(fn).parameters.values())[1:]:
        kwargs = {"required": param.default is inspect.Parameter.empty}
        if param.name.endswith("_paths"):
            kwargs["nargs"] = "+"
        elif isinstance(param.default, int):
            kwargs["type"] = int
            kwargs["default"] = param.default
        elif param.default is not inspect.Parameter.empty:
            kwargs["default"] = param.default
        p.add_argument(f"--{param.name}", **kwargs)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratelens", description=__doc__.splitlines()[0])
    kinds = parser.add_subparsers(dest="kind", required=True)
    q = kinds.add_parser("query", help="run a query over a folder of Parquet tables")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", required=True, help="new folder for the Parquet result")
    j = kinds.add_parser("job", help="run a file-to-file report job")
    sub = j.add_subparsers(dest="name", required=True)
    for name, fn in sorted(JOBS.items()):
        _job_parser(sub, name, fn)
    args = vars(parser.parse_args(argv))

    spark = submitted_session()
    if args.pop("kind") == "query":
        QUERIES[args["name"]](spark, args["tables"]).write.mode("errorifexists").parquet(args["out"])
    else:
        fn = JOBS[args.pop("name")]
        fn(spark, **args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
