"""Exports: the two recommendation documents and the rows behind every chart and map.

This is the batch job a data team schedules: it reads the input tables once
per analysis and writes

* ``data.json`` and ``data_difficulty.json``: one JSON document each, keyed
  by band ``"1000"`` to ``"16400"`` in numeric order, every band present,
  entries in rank order with null fields kept;
* the point rows of the play-count scatter plots, the bin rows of both
  rating distribution charts, the count rows of both region maps (largest
  first) and the region mismatch table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.plans import quality, ratings, recommend, regions
from scorelens.session import cut_lineage
from scorelens.sources.sinks import publish_rows, write_band_document

# Output names of the two recommendation documents.
DOCUMENTS = {recommend.POPULAR: "data.json", recommend.EASIEST: "data_difficulty.json"}


def write_recommendations(
    players: DataFrame, b50: DataFrame, musics: DataFrame, rating_table: DataFrame, readings: DataFrame, out_dir: str
) -> DataFrame:
    """Write both recommendation documents under ``out_dir``; returns them as written, as rows ``(document, json)``.

    Each document is bounded by 155 bands times 150 entries, whatever the
    number of scores, so it is assembled in a single final aggregate.
    """
    # Both documents rank the same per-band chart statistics, which are
    # bounded by bands times catalogue charts: they are computed once.
    stats = cut_lineage(recommend.chart_pass_stats(b50, players))
    docs = []
    for kind, name in DOCUMENTS.items():
        lists = recommend.recommendation_lists(players, b50, musics, rating_table, readings, kind, stats=stats)
        write_band_document(lists, f"{out_dir}/{name}")
        text = players.sparkSession.read.schema("json string").text(f"{out_dir}/{name}")
        docs.append(text.select(F.lit(name).alias("document"), "json"))
    return docs[0].unionByName(docs[1])


def publish_reports(regions_df: DataFrame, players: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the rows behind every chart, map and table under ``out_dir``, one folder per report.

    Returns the manifest: per report the ``rows`` written and a ``total`` to
    check them by, both read back from the files.  The total adds up players
    or plays; for the mismatch table it is the number of rows.
    """
    # Region names and bins are bounded by construction: one ordered file each.
    reports = [
        ("region_common", regions.players_by_common_region(regions_df), "len", regions.map_order()),
        ("region_first", regions.players_by_first_region(regions_df), "len", regions.map_order()),
        ("region_mismatch", regions.region_mismatch(regions_df), None, None),
        ("pc_rating", ratings.play_count_vs_rating(regions_df, players), "play_count", None),
        ("rating_below_10000", ratings.rating_histogram_below_10000(players), "count", ["bin_start"]),
        ("rating_from_10000", ratings.rating_histogram_from_10000(players), "count", ["bin_start"]),
    ]
    manifest = []
    for name, rows, counted, order in reports:
        publish_rows(rows, f"{out_dir}/{name}", fmt, order_by=order, single_file=order is not None)
        saved = players.sparkSession.read.schema(rows.schema).option("header", True).format(fmt).load(f"{out_dir}/{name}")
        total = F.coalesce(F.sum(counted), F.lit(0)) if counted else F.count(F.lit(1))
        manifest.append(saved.agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"), total.cast("bigint").alias("total")
        ).select("report", "rows", "total"))
    return reduce(DataFrame.unionByName, manifest)


def export_all(
    players: DataFrame,
    b50: DataFrame,
    musics: DataFrame,
    regions_df: DataFrame,
    rating_table: DataFrame,
    readings: DataFrame,
    out_dir: str,
) -> None:
    """Run every export into ``out_dir``: documents, reports and their manifest, and the score quality report."""
    out = out_dir.rstrip("/")
    publish_rows(quality.score_rows_quality(b50, players, musics), f"{out}/score_rows_quality", single_file=True)
    write_recommendations(players, b50, musics, rating_table, readings, out)
    publish_rows(publish_reports(regions_df, players, out, "csv"), f"{out}/manifest", single_file=True)
