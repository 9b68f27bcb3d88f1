-- A break of 60 minutes or more between two plays of a player starts a new session.
WITH plays AS (
    SELECT DISTINCT user_id, music_id, level, achievement, dx_rating, play_time
    FROM score_log
    WHERE music_id IS NOT NULL AND play_time IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
), breaks AS (
    SELECT *, coalesce(play_time - lag(play_time) OVER w >= INTERVAL 60 MINUTES, true) AS starts
    FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY play_time)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY play_time ROWS UNBOUNDED PRECEDING) AS session
    FROM breaks
)
SELECT user_id, min(play_time) AS session_start, max(play_time) AS session_end, count(*) AS plays,
       count(DISTINCT (music_id, level)) AS charts, count(*) FILTER (achievement >= 970000) AS passes
FROM numbered
GROUP BY user_id, session
