WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band, CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS hi
    FROM range(1000, 16401, 100) t(lo)
),
rows_of AS (
    SELECT 'best' AS source, user_id, music_id, level, achievement, dx_rating FROM b50
    UNION ALL SELECT 'play', user_id, music_id, level, achievement, dx_rating FROM score_log
),
stats AS (
    SELECT r.source, bd.band, r.music_id, r.level, count(*) AS total,
           count(*) FILTER (WHERE r.achievement >= 970000 AND r.dx_rating >= floor(bd.hi / 50)) AS passed
    FROM rows_of r JOIN players p USING (user_id)
    JOIN bands bd ON p.player_rating >= bd.band AND p.player_rating < bd.hi
    WHERE r.music_id IS NOT NULL AND r.level IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT band, music_id, level FROM stats s
    JOIN (SELECT DISTINCT id AS music_id, name, level, difficulty FROM musics) USING (music_id, level)
    WHERE source = 'best' AND passed > 0 AND passed < total
    QUALIFY row_number() OVER (
        PARTITION BY band
        ORDER BY passed DESC, round_even(100.0::DOUBLE * passed / total, 2) DESC, music_id, level, name, difficulty NULLS FIRST
    ) <= 150
),
marked AS (
    SELECT *, (band, music_id, level) IN (SELECT (band, music_id, level) FROM ranked) AS listed FROM stats WHERE source = 'play'
),
sums AS (
    SELECT band, CAST(coalesce(sum(total) FILTER (WHERE listed), 0) AS BIGINT) AS listed_plays,
           CAST(coalesce(sum(passed) FILTER (WHERE listed), 0) AS BIGINT) AS listed_passes,
           CAST(coalesce(sum(total) FILTER (WHERE NOT listed), 0) AS BIGINT) AS other_plays,
           CAST(coalesce(sum(passed) FILTER (WHERE NOT listed), 0) AS BIGINT) AS other_passes
    FROM marked GROUP BY band
)
SELECT band, listed_plays, listed_passes, listed_passes / nullif(listed_plays, 0) AS listed_rate,
       other_plays, other_passes, other_passes / nullif(other_plays, 0) AS other_rate
FROM sums
