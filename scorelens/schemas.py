"""Columns each job needs from the input tables, with their Spark types.

Tables are bound by column name: the loader casts the named columns to these
types and ignores any other column, so wider source files work unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("player_rating", T.IntegerType(), True),
    ]
)

B50 = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("music_id", T.IntegerType(), True),
        T.StructField("level", T.IntegerType(), True),
        T.StructField("achievement", T.IntegerType(), True),
        T.StructField("dx_rating", T.IntegerType(), True),
    ]
)

MUSICS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("level", T.IntegerType(), False),
        T.StructField("difficulty", T.DecimalType(3, 1), True),
    ]
)

SCORE_LOG = T.StructType([*B50.fields, T.StructField("play_time", T.TimestampNTZType(), True)])

REGIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("region_id", T.IntegerType(), True),
        T.StructField("play_count", T.LongType(), True),
        T.StructField("created", T.TimestampNTZType(), True),
    ]
)

RATING_TABLE = T.StructType(
    [
        T.StructField("row_no", T.LongType(), False),
        T.StructField("target_rating", T.IntegerType(), False),
        T.StructField("difficulty", T.DecimalType(3, 1), False),
        T.StructField("achievement", T.IntegerType(), False),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("surface", T.StringType(), False),
        T.StructField("reading", T.StringType(), False),
    ]
)

TABLES: dict[str, T.StructType] = {
    "players": PLAYERS,
    "b50": B50,
    "musics": MUSICS,
    "regions": REGIONS,
    "score_log": SCORE_LOG,
    "rating_table": RATING_TABLE,
    "readings": READINGS,
}
