"""Weekly segmentation from the command line.

    python -m transitlens.jobs.weekly_segments --input EXPORT --output FOLDER [--sep ,] [--k 6] [--seed 1]

EXPORT has ``cardId`` plus ``<weekday>_<HH>`` slot columns.  It is Parquet, or
delimited text with headers when its name ends in .csv or .tsv or ``--sep``
names the separator (for a folder of files without extension, say).  FOLDER
must not exist; it receives ``members/``, ``sizes/``, ``grids/`` and ``profile/``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ..plans.segmentation import run_weekly_segments_from_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Cluster cards by weekly activity and write segment profiles.")
    parser.add_argument("--input", required=True, help="export as Parquet, or CSV with header (cardId + <weekday>_<HH> columns)")
    parser.add_argument("--output", required=True, help="new folder for members/, sizes/, grids/ and profile/ (must not exist)")
    parser.add_argument("--sep", help="separator of a delimited export; read as delimited text whatever its name")
    parser.add_argument("--k", type=int, default=6, help="number of clusters (default 6)")
    parser.add_argument("--seed", type=int, default=1, help="k-means seed (default 1)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("weekly-segments").getOrCreate()
    profile = run_weekly_segments_from_path(spark, args.input, args.output, k=args.k, seed=args.seed, sep=args.sep)
    sizes = profile.select("cluster", "n").distinct().orderBy("cluster").collect()
    for r in sizes:
        print(f"cluster {r.cluster}: {r.n} cards")


if __name__ == "__main__":
    main()
