"""Command-line entry points for the batch jobs.

    python -m rankkit.cli split    --size full --data DIR --out PATH
    python -m rankkit.cli baseline --size full --data DIR
    python -m rankkit.cli tune     --size small --data DIR --out PATH
    python -m rankkit.cli train    --size full --data DIR --out PATH
    python -m rankkit.cli export   --data DIR --out PATH

``--size`` is ``small`` (shuffled 60/20/20 users, smaller ALS grid) or
``full`` (evaluation users gated on activity, larger grid).  ``DIR`` holds
``ratings.parquet``; reports print as tables, outputs go to ``PATH``.  The
session takes its settings (master, memory, ``spark.checkpoint.dir``) from
the usual Spark configuration, such as ``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rankkit.operators import factorisation as fx
from rankkit.plans import factorisation, popularity, splitting
from rankkit.sources.models import save_model
from rankkit.sources.tables import read_ratings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rankkit")
    parser.add_argument("job", choices=["split", "baseline", "tune", "train", "export"])
    parser.add_argument("--size", choices=["small", "full"], default="full")
    parser.add_argument("--data", required=True, help="folder holding ratings.parquet")
    parser.add_argument("--out", help="target folder (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rankkit-{args.job}").getOrCreate()

    if args.job == "split":
        splitting.run_split(spark, read_ratings(spark, args.data), args.out, args.size)
    elif args.job == "baseline":
        path = splitting.written_split(spark, args.data, args.size)
        popularity.sweep_from_split(spark, path).show()
        popularity.baseline_from_split(spark, path).show()
    elif args.job == "tune":
        path = splitting.written_split(spark, args.data, args.size)
        trials = factorisation.grid_from_split(spark, path, args.size)
        if args.out:
            trials.write.option("header", True).csv(args.out)
        trials.show()
        factorisation.tuning_from_split(spark, path, args.size).show()
    elif args.job == "train":
        path = splitting.written_split(spark, args.data, args.size)
        train = splitting.read_split(spark, path).where(F.col("split") == "train")
        model = fx.fit_als(
            train, factorisation.EXPORT_RANK, factorisation.EXPORT_REG, factorisation.EXPORT_ITER, factorisation.SEED
        )
        save_model(model, args.out)
    elif args.job == "export":
        factorisation.export_to(spark, args.data, args.out).show(5)


if __name__ == "__main__":
    main()
