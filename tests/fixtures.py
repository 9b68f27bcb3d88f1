"""A small hand-worked dataset with known answers for every analysis."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from scorelens.schemas import B50, MUSICS, PLAYERS, RATING_TABLE, READINGS, REGIONS


def d(x: str) -> Decimal:
    return Decimal(x)


PLAYERS_ROWS = [(1, 13000), (2, 13050), (3, 13099), (4, 13100), (5, 12950), (6, 999), (7, 16500)]
MUSICS_ROWS = [
    (100, "Alpha", 3, d("12.5")),
    (100, "Alpha", 3, d("12.5")),
    (10200, "カラフル", 3, d("12.6")),
    (10000, "東京", 2, d("12.0")),
    (300, "always", 3, d("13.0")),
    (400, "Never", 3, d("14.0")),
]
B50_ROWS = [
    (1, 100, 3, 970000, 262), (2, 100, 3, 1005000, 281), (3, 100, 3, 969999, 270),
    (4, 100, 3, 1005000, 281), (1, 10200, 3, 1000000, 272), (2, 10200, 3, 990000, 261),
    (1, 10000, 2, 1005000, 270), (2, 10000, 2, 980000, 240), (3, 10000, 2, 975000, 234),
    (1, 300, 3, 995000, 272), (5, 300, 3, 960000, 209), (2, 400, 3, 900000, 191),
]
RATING_ROWS = [
    (1, 262, d("13.6"), 970000), (2, 262, d("12.6"), 995000),
    (3, 262, d("12.2"), 1000000), (4, 262, d("11.7"), 1005000),
]
REGIONS_ROWS = [
    (1, 1, 5, "2023-01-01"), (1, 3, 20, "2023-06-01"), (2, 29, 7, "2023-02-01"),
    (3, 25, 1, "2023-01-05"), (3, 99, 9, "2023-03-01"), (4, 8, 30, "2023-01-10"),
    (4, 3, 2, "2023-04-01"), (5, 3, 4, "2023-05-01"), (8, 25, 3, "2023-07-01"),
]
READINGS_ROWS = [("東", "ひがし"), ("東京", "とうきょう")]


def tables(spark):
    regions_rows = [(u, r, p, dt.datetime.fromisoformat(c)) for u, r, p, c in REGIONS_ROWS]
    return {
        "players": spark.createDataFrame(PLAYERS_ROWS, PLAYERS),
        "musics": spark.createDataFrame(MUSICS_ROWS, MUSICS),
        "b50": spark.createDataFrame(B50_ROWS, B50),
        "rating_table": spark.createDataFrame(RATING_ROWS, RATING_TABLE),
        "regions": spark.createDataFrame(regions_rows, REGIONS),
        "readings": spark.createDataFrame(READINGS_ROWS, READINGS),
    }


def one_column(spark, values, name, dtype):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}").select(F.col(name))
