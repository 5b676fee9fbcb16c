"""Command line: reconcile a delivery, or generate sample feeds.

    python -m tallyline.cli reconcile --system-dir DIR --bank-dir DIR --from 2024-11-01 --to 2024/11/02 \\
        --state-dir DIR --reports-dir DIR [--batch NAME]
    python -m tallyline.cli generate-sample --out-dir DIR --banks ARKA,BELVA [--seed N] [--end ...] [--stamp ...]
    python -m tallyline.cli compact --state-dir DIR [--table match_map]

All four reconcile inputs are required. Dates are YYYY-MM-DD or YYYY/MM/DD.
The state folder keeps the stores and the match map between runs; it and
the reports folder should be on storage that every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from tallyline.operators import generate as G
from tallyline.operators.matching import as_date
from tallyline.plans import reconcile as RC
from tallyline.plans import state
from tallyline.plans.profile_jobs import write_feeds
from tallyline.session import checkpointed, ensure_checkpoint_dir


def _date(text: str) -> dt.date:
    try:
        return as_date(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"{text!r} is not a date in YYYY-MM-DD or YYYY/MM/DD form") from exc


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyline")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("reconcile", help="load a delivery, match one batch and report")
    r.add_argument("--system-dir", required=True)
    r.add_argument("--bank-dir", required=True)
    r.add_argument("--from", dest="start", required=True, type=_date)
    r.add_argument("--to", dest="end", required=True, type=_date)
    r.add_argument("--state-dir", required=True)
    r.add_argument("--reports-dir", required=True)
    r.add_argument("--batch", default=None, help="reconcile this system file instead of the last one")
    g = sub.add_parser("generate-sample", help="write seeded sample feeds")
    g.add_argument("--out-dir", required=True)
    g.add_argument("--banks", required=True, help="comma-separated bank codes")
    g.add_argument("--seed", type=int, default=1)
    g.add_argument("--end", default=None, help="last tick, YYYY-MM-DD HH:MM:SS (default: now, UTC)")
    g.add_argument("--stamp", default=None, help="file name stamp (default: unix seconds of the end)")
    g.add_argument("--rows", type=int, default=10_000)
    c = sub.add_parser("compact", help="fold a state table's committed changes into one version")
    c.add_argument("--state-dir", required=True)
    c.add_argument("--table", default="match_map")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName("tallyline").getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.command == "reconcile":
        if args.end < args.start:
            raise SystemExit("--to is before --from")
        result = RC.reconcile_folders(spark, args.system_dir, args.bank_dir, args.start, args.end,
                                      args.state_dir, args.reports_dir, args.batch)
        summary = result.summary.first().asDict()
        rejected = [r.asDict() for r in result.rejected.collect()]
        print(json.dumps({"batch": result.batch, "summary": {k: str(v) if v is not None else None
                                                             for k, v in summary.items()},
                          "rejected_files": rejected, "reports": result.reports_path}, default=str))
        return 0
    if args.command == "compact":
        print(state.compact(spark, args.state_dir, args.table))
        return 0
    end = dt.datetime.fromisoformat(args.end) if args.end else dt.datetime.now(dt.timezone.utc).replace(
        tzinfo=None, microsecond=0)
    stamp = args.stamp or str(int(end.replace(tzinfo=dt.timezone.utc).timestamp()))
    ledger = G.generate_ledger(spark, end, [b.strip() for b in args.banks.split(",") if b.strip()], args.seed)
    rows = checkpointed(G.sample_feeds(ledger, args.seed, stamp, args.rows))
    print(write_feeds(rows, args.out_dir))
    return 0


if __name__ == "__main__":
    sys.exit(main())
