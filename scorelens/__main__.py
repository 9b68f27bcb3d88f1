"""Command line: ``python -m scorelens TABLES_DIR OUT_DIR`` runs every export."""

from __future__ import annotations

import argparse

from scorelens.plans.exports import export_all
from scorelens.session import build_session
from scorelens.sources.tables import load_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Export recommendations, charts and maps from the input tables.")
    parser.add_argument("tables_dir", help="folder holding players, b50, musics, regions, rating_table, readings")
    parser.add_argument("out_dir", help="folder to write the exports into")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    t = {n: load_table(spark, args.tables_dir, n) for n in ["players", "b50", "musics", "regions", "rating_table", "readings"]}
    export_all(t["players"], t["b50"], t["musics"], t["regions"], t["rating_table"], t["readings"], args.out_dir)


if __name__ == "__main__":
    main()
