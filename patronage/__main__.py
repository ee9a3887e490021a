"""Command line.

``python -m patronage JOB DATA_DIR OUT_DIR [--from-exports]`` runs a writing
job: clean, education, wine, segments, line-segments (batch) or
ingest-stream, counts-stream (Structured Streaming, processing what has
arrived and stopping; re-run to resume). ``--raw-csv FILE`` reads the raw
customers from a ';'-separated export with a header instead of DATA_DIR;
``--clean-csv FILE`` answers a question from an existing clean table.

``python -m patronage code-size SOURCE_DIR OUT_DIR [--ext java pig]`` counts
the code lines of a source tree on disk.

``python -m patronage run NAME DATA_DIR OUT_DIR`` runs any job of
``patronage.plans.runs`` or ``patronage.streaming.runs`` by name and writes
its result as Parquet to OUT_DIR, replacing earlier output.

Scratch tables a job writes below the checkpoint folder are removed when it
ends.

DATA_DIR holds the input tables as ``<name>.parquet`` (a file or a folder of
part files); results are written below OUT_DIR.
"""

from __future__ import annotations

import argparse

from patronage.plans import runs
from patronage.plans.jobs import JOBS
from patronage.session import build_session, scratch_scope
from patronage.streaming import runs as stream_runs


def _named_job(name: str):
    for module in (runs, stream_runs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS) + ["run"])
    parser.add_argument("args", nargs="+", help="[NAME] DATA_DIR OUT_DIR")
    parser.add_argument("--from-exports", action="store_true",
                        help="start from the raw export lines instead of profiles_raw")
    parser.add_argument("--raw-csv", default=None,
                        help="raw customer export (';', header) instead of profiles_raw")
    parser.add_argument("--clean-csv", default=None,
                        help="existing clean table to answer a question from")
    parser.add_argument("--ext", nargs="+", default=["java", "pig"],
                        help="extensions for code-size")
    parser.add_argument("--master", default=None, help="e.g. local[8]; default: spark-submit's")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        _run(parser, args, spark)
    return 0


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace, spark) -> None:
    if args.job == "run":
        if len(args.args) != 3:
            parser.error("run needs NAME DATA_DIR OUT_DIR")
        name, data_dir, out_dir = args.args
        _named_job(name)(spark, data_dir).write.mode("overwrite").parquet(out_dir)
        return
    if len(args.args) != 2:
        parser.error(f"{args.job} needs DATA_DIR OUT_DIR")
    data_dir, out_dir = args.args
    if args.job == "code-size":
        JOBS[args.job](spark, data_dir, out_dir, extensions=tuple(args.ext))
    elif args.job == "clean":
        JOBS[args.job](spark, data_dir, out_dir, args.from_exports, raw_csv=args.raw_csv)
    elif args.job in ("education", "wine", "segments"):
        JOBS[args.job](spark, data_dir, out_dir, args.from_exports,
                       raw_csv=args.raw_csv, clean_csv=args.clean_csv)
    else:
        JOBS[args.job](spark, data_dir, out_dir, args.from_exports)


if __name__ == "__main__":
    raise SystemExit(main())
