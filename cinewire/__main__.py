"""Run one job from the command line and write its result as Parquet.

    python -m cinewire plans.ratings.top_rated_movies /data/tables /data/out/top_rated
    python -m cinewire streaming.feed.ingest_feed_stream /data/tables /data/out/feed_load

The first argument names a ``*_job`` function by module path under
``cinewire`` (without the ``_job`` suffix); it is called with the session
and the tables folder, and its result is written to the output folder.
"""

from __future__ import annotations

import argparse
import importlib

from cinewire.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinewire", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and job name, e.g. plans.ratings.top_rated_movies")
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", help="folder the result is written to (replaced if present)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and stream state")
    args = parser.parse_args(argv)

    module_path, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"cinewire.{module_path}"), f"{name}_job")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
