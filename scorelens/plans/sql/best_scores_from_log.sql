WITH plays AS (
    SELECT DISTINCT user_id, music_id, level, achievement, dx_rating FROM score_log
    WHERE music_id IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000 AND dx_rating IS NOT NULL
),
best AS (
    SELECT * FROM plays
    QUALIFY row_number() OVER (PARTITION BY user_id, music_id, level ORDER BY dx_rating DESC, achievement DESC) = 1
)
SELECT * FROM best
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dx_rating DESC, achievement DESC, music_id, level) <= 50
