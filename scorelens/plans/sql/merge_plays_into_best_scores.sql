WITH plays AS (
    SELECT user_id, music_id, level, achievement, dx_rating, true AS old FROM b50
    UNION ALL SELECT user_id, music_id, level, achievement, dx_rating, false FROM score_log
), charts AS (
    SELECT user_id, music_id, level, max((dx_rating, achievement)) AS new, max((dx_rating, achievement)) FILTER (old) AS old
    FROM plays
    WHERE music_id IS NOT NULL AND dx_rating IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
    GROUP BY user_id, music_id, level
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY new DESC, music_id, level) <= 50 AS kept,
           old IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY old DESC NULLS LAST, music_id, level) <= 50 AS was_kept
    FROM charts
)
SELECT user_id, coalesce(sum(old[1]) FILTER (was_kept), 0) AS rating_before, sum(new[1]) FILTER (kept) AS rating_after,
       count(*) FILTER (kept AND old IS NULL) AS entered, count(*) FILTER (kept AND new[1] > old[1]) AS improved,
       count(*) FILTER (NOT kept AND old IS NOT NULL) AS dropped
FROM ranked GROUP BY user_id
