"""Command-line runner for the named jobs.

    python -m envpulse list
    python -m envpulse stream --servers HOST:PORT --topic NAME --out DIR [--offsets latest]
                           [--database jdbc:postgresql://HOST/NAME]
    python -m envpulse run JOB --data DIR [--out PATH] [--format parquet] [--show 20]
                           [--as-of now | 2026-03-02T08:00:00Z] [--lookback 10] [--sensor 1000]

Batch jobs come from ``envpulse.plans`` (dashboard, history, feed); the
streaming replays from ``envpulse.streaming.replay``. Dashboard jobs take the
snapshot options; the others ignore them. ``--data`` and ``--database`` take
JDBC URLs; user, password and driver are ``spark.envpulse.jdbc.*`` settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from envpulse.plans import dashboard, feed, history
from envpulse.plans.params import REPORT, Snapshot
from envpulse.session import build_session
from envpulse.sources.broker import read_kafka_stream
from envpulse.streaming import jobs as streaming_jobs
from envpulse.streaming import replay

MODULES = (dashboard, history, feed, replay)


def jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)`` first."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_") and len(params) >= 2
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def stream(servers: str, topic: str, out: str, offsets: str, database: str | None = None) -> None:
    """Run the raw ingest and the window aggregate on a Kafka topic until one of them stops or fails.

    They write Parquet tables under ``out``, or append to the tables of ``database``.
    """
    spark = build_session("envpulse-stream")
    raw, agg = (read_kafka_stream(spark, servers, topic, offsets) for _ in range(2))
    streaming_jobs.await_any(streaming_jobs.run_pipeline(raw, agg, out, database=database))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="envpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with the stored tables, or the JDBC URL of a database")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--as-of", default="now", help="UTC instant the dashboard slice ends at (default: now)")
    run.add_argument("--lookback", type=int, default=REPORT.lookback_minutes)
    run.add_argument("--sensor", type=int, default=None, help="one sensor id (default: all sensors)")
    live = sub.add_parser("stream", help="run the live pipeline from Kafka into the reading and window tables")
    live.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    live.add_argument("--topic", required=True)
    live.add_argument("--out", required=True, help="folder for the tables and checkpoints")
    live.add_argument("--offsets", default="latest", help="where a first start begins: latest or earliest")
    live.add_argument("--database", help="JDBC URL of the database to append to, instead of tables under --out")
    args = parser.parse_args(argv)

    if args.command == "stream":
        stream(args.servers, args.topic, args.out, args.offsets, args.database)
        return 0
    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'envpulse list'")
    fn = table[args.job]
    spark = build_session(f"envpulse-{args.job}")
    kwargs = {}
    if "snap" in inspect.signature(fn).parameters:
        as_of = Snapshot.now().as_of if args.as_of == "now" else args.as_of
        kwargs["snap"] = Snapshot(as_of, args.lookback, args.sensor)
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
