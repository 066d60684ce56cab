"""Command line for the trip jobs: ``python -m taxilens`` or ``spark-submit taxilens/__main__.py``.

Examples::

    spark-submit --py-files taxilens.zip taxilens/__main__.py analyze --input s3a://bucket/trips/ \\
        --output s3a://bucket/results/2023-q1
    python -m taxilens hot-routes --input data/yellow_trips.parquet --output out/hot_routes.parquet
"""

from __future__ import annotations

import argparse
import json
import sys

from taxilens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="taxilens", description="Taxi trip analytics jobs on Spark")
    p.add_argument("--master", default=None, help="Spark master (default: the submitting environment's)")
    sub = p.add_subparsers(dest="job", required=True)

    a = sub.add_parser("analyze", help="full strict analysis run")
    a.add_argument("--input", required=True, help="folder of trip files")
    a.add_argument("--output", required=True)
    a.add_argument("--pattern", default="*.parquet", help="file name pattern within the input folder")
    a.add_argument("--simple", action="store_true", help="skip clustering and the efficiency table")

    b = sub.add_parser("basic", help="basic run: routes, zone counts, hourly counts")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--pattern", default="*.parquet")

    h = sub.add_parser("hot-routes", help="cluster job: top 1000 routes under minimal cleaning")
    h.add_argument("--input", required=True, help="trip Parquet URI")
    h.add_argument("--output", required=True, help="output Parquet URI")

    c = sub.add_parser("compact", help="compact run over the narrow extract")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)

    r = sub.add_parser("explore", help="exploration run over the uncleaned narrow extract")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)

    z = sub.add_parser("zones", help="build the processed zone table from raw lookups")
    z.add_argument("--input", required=True, nargs="+", help="candidate zone files, tried in order")
    z.add_argument("--output", required=True)

    t = sub.add_parser("train-fares", help="train, evaluate and save the fare model")
    t.add_argument("--input", required=True, help="rides Parquet URI")
    t.add_argument("--model", required=True, help="model folder")
    t.add_argument("--kind", default="random_forest", choices=["linear", "random_forest", "gradient_boosting"])

    s = sub.add_parser("score-fares", help="score rides with a saved fare model")
    s.add_argument("--input", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--output", required=True)

    i = sub.add_parser("ingest", help="append newly arrived trip files to the clean trip table")
    i.add_argument("--input", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--pattern", default="*.parquet")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from taxilens.plans import runs
    from taxilens.sources.trips import read_rides
    from taxilens.streaming import trips as streams

    spark = build_session(master=args.master)
    if args.job == "analyze":
        out = runs.run_trip_analysis(spark, args.input, args.output, args.pattern, advanced=not args.simple)
    elif args.job == "basic":
        out = runs.run_basic_analysis(spark, args.input, args.output, args.pattern)
    elif args.job == "hot-routes":
        out, cleaned = runs.remote_hot_routes(spark, args.input, args.output)
        print(json.dumps({"cleaned_rows": cleaned}))
    elif args.job == "compact":
        out = runs.run_compact_analysis(spark, args.input, args.output)
    elif args.job == "explore":
        out = runs.run_raw_analysis(spark, args.input, args.output)
    elif args.job == "zones":
        out = runs.build_zone_lookup(spark, args.input, args.output)
    elif args.job == "train-fares":
        out = runs.train_fare_model(spark, read_rides(spark, args.input), args.model, args.kind)
    elif args.job == "score-fares":
        out = runs.score_fares(spark, read_rides(spark, args.input), args.model, args.output)
    else:
        out = streams.run_incremental_ingest(spark, args.input, args.table, args.checkpoint, args.pattern)
    out.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
