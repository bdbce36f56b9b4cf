"""Command line: list the jobs or run one over a folder of tables.

    python -m adoptlens list
    python -m adoptlens run daily_summary /data/adoption --output /data/out/daily_summary
    python -m adoptlens run chat_top_authors /data/adoption --show 20
    python -m adoptlens refresh --warehouse /shared/adoption --database adoption \
        --log /data/download_log --pull-payloads /landing/pull_payloads \
        --star-payloads /landing/star_payloads \
        --star-history-csv seeds/star_history --chat-history-csv seeds/chat_history
    python -m adoptlens retire-chat --warehouse /shared/adoption --database adoption \
        --before 2021-01-01

Submit with ``spark-submit -m adoptlens ...`` or run under any environment
where ``SparkSession.builder.getOrCreate()`` reaches the cluster.  The job's
result is written as Parquet to ``--output`` (which must not exist yet) or
its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date, datetime, time, timezone


def job_names() -> list[str]:
    from adoptlens.plans import jobs
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        required = [p for p, v in sig.parameters.items() if v.default is inspect.Parameter.empty]
        returns = sig.return_annotation
        if required == ["spark", "data_dir"] and returns in (inspect.Signature.empty, "DataFrame"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adoptlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    ref = sub.add_parser("refresh", help="run the whole refresh into a warehouse")
    ref.add_argument("--warehouse", required=True, help="shared folder of the warehouse")
    ref.add_argument("--database", required=True, help="catalog database name")
    ref.add_argument("--log", required=True, help="download log (plain or day-partitioned)")
    ref.add_argument("--pull-payloads", help="landed image responses (Parquet)")
    ref.add_argument("--star-payloads", help="landed repository responses (Parquet)")
    ref.add_argument("--star-history-csv", help="star history seed folder or file")
    ref.add_argument("--chat-history-csv", help="chat history seed folder or file")
    ref.add_argument("--tables", help="folder of <table>.parquet to create missing "
                                      "snapshot, message and history tables from")
    ref.add_argument("--full-refresh", action="store_true",
                     help="rebuild the stored download extract from the whole log")
    old = sub.add_parser("retire-chat", help="keep daily counts of old chat messages and delete the messages")
    old.add_argument("--warehouse", required=True, help="shared folder of the warehouse")
    old.add_argument("--database", required=True, help="catalog database name")
    old.add_argument("--before", required=True, type=date.fromisoformat, help="first UTC day that stays, as YYYY-MM-DD")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    from adoptlens.config import apply_conf, recommended_conf
    from adoptlens.plans import jobs

    spark = SparkSession.builder.appName(f"adoptlens-{args.command}").getOrCreate()
    # Keep the session's shuffle width; add the other recommended settings.
    apply_conf(spark, recommended_conf(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    if args.command == "refresh":
        return _refresh(spark, args)
    if args.command == "retire-chat":
        return _retire_chat(spark, args)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _refresh(spark, args) -> int:
    from adoptlens import schemas
    from adoptlens.plans.refresh import Inputs, refresh
    from adoptlens.sinks.warehouse import Warehouse
    from adoptlens.sources.tables import read_table

    wh = Warehouse(spark, args.warehouse, args.database)
    if args.tables:
        for t in ("pull_snapshots", "star_snapshots", "chat_messages", "star_history",
                  "chat_history"):
            if not wh.exists(t):
                wh.create(t, read_table(spark, args.tables, t))
    def payloads(path, name):
        return spark.read.schema(schemas.TABLES[name]).parquet(path) if path else None

    inputs = Inputs(download_log=args.log,
                    star_history_csv=args.star_history_csv,
                    chat_history_csv=args.chat_history_csv,
                    pull_payloads=payloads(args.pull_payloads, "pull_payloads"),
                    star_payloads=payloads(args.star_payloads, "star_payloads"))
    refresh(spark, wh, inputs, full=args.full_refresh).show(20, truncate=False)
    return 0


def _retire_chat(spark, args) -> int:
    from adoptlens.plans.retirement import retire_messages
    from adoptlens.sinks.warehouse import Warehouse

    midnight = datetime.combine(args.before, time(), timezone.utc)
    retire_messages(Warehouse(spark, args.warehouse, args.database), int(midnight.timestamp()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
