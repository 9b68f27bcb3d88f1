WITH plays AS (
    SELECT DISTINCT user_id, music_id, level, achievement, dx_rating, play_time, year(play_time)::int AS year
    FROM score_log
    WHERE music_id IS NOT NULL AND play_time IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
), first_passes AS (
    SELECT user_id, music_id, level, min(year) AS year FROM plays WHERE achievement >= 970000 GROUP BY ALL
), new_passes AS (
    SELECT user_id, year, count(*) AS new_passes FROM first_passes GROUP BY ALL
), favourites AS (
    SELECT user_id, year, music_id, level, count(*) AS plays,
           row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, music_id, level) AS place
    FROM plays GROUP BY user_id, year, music_id, level
), hardest AS (
    SELECT user_id, year, max(difficulty) AS hardest_pass
    FROM plays p JOIN musics m ON m.id = p.music_id AND m.level = p.level WHERE achievement >= 970000 GROUP BY ALL
), years AS (
    SELECT user_id, year, count(*) AS plays, count(DISTINCT play_time::date) AS days, count(DISTINCT (music_id, level)) AS charts
    FROM plays GROUP BY ALL
)
SELECT y.user_id, y.year, y.plays, days, charts, coalesce(new_passes, 0) AS new_passes, f.music_id AS favourite_music_id,
       f.level AS favourite_level, f.plays AS favourite_plays, hardest_pass
FROM years y
JOIN favourites f ON f.user_id = y.user_id AND f.year = y.year AND place = 1
LEFT JOIN new_passes n ON n.user_id = y.user_id AND n.year = y.year
LEFT JOIN hardest h ON h.user_id = y.user_id AND h.year = y.year
