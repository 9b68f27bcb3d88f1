WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band, CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS hi
    FROM range(1000, 16401, 100) t(lo)
),
counts AS (
    SELECT bd.band, b.music_id, b.level, count(*) AS total_player,
           count(*) FILTER (WHERE b.achievement >= 970000 AND b.dx_rating >= floor(bd.hi / 50)) AS passed_players
    FROM b50 b JOIN players p ON b.user_id = p.user_id
    JOIN bands bd ON p.player_rating >= bd.band AND p.player_rating < bd.hi
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
    GROUP BY ALL
)
SELECT *, passed_players / total_player AS pass_rate,
       lag(band) OVER chart AS prev_band,
       passed_players / total_player - lag(passed_players / total_player) OVER chart AS change
FROM counts
WINDOW chart AS (PARTITION BY music_id, level ORDER BY band)
