"""Command line: run the hazard assessment and write its report tables.

    python -m basinrisk report --data <input folder> --out <output folder>
           [--model <saved model>] [--fire-id <id> ...] [--master local[*]]
    python -m basinrisk train --data <input folder> --out <output folder>
    python -m basinrisk validate --data <input folder> --out <output folder>

The exit code is 0 whatever the tiers; the manifest of written tables is
printed as JSON lines.
"""

from __future__ import annotations

import argparse
import json
import sys

from basinrisk.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basinrisk", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=("report", "train", "validate"))
    parser.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--model", help="saved model folder; trained from the labels when absent")
    parser.add_argument("--fire-id", type=int, action="append", help="limit the report to these fires")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; the cluster default when absent")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "report":
        from basinrisk.plans.assessment import report
        out = report(spark, args.data, args.out, model_path=args.model, fire_ids=args.fire_id)
    elif args.command == "train":
        from basinrisk.plans.model import train_model
        out = train_model(spark, args.data, args.out)
    else:
        from basinrisk.plans.model import validate
        out = validate(spark, args.data, args.out)
    for row in out.collect():
        print(json.dumps(row.asDict(recursive=True), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
