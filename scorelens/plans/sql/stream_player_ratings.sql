-- What the stream has to show once every play has arrived.
WITH plays AS (
    SELECT DISTINCT user_id, music_id, level, achievement, dx_rating, play_time
    FROM score_log
    WHERE level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
      AND music_id IS NOT NULL AND dx_rating IS NOT NULL AND play_time IS NOT NULL
), bests AS (
    SELECT user_id, max(dx_rating) AS best, row_number() OVER (PARTITION BY user_id ORDER BY max(dx_rating) DESC) AS place
    FROM plays GROUP BY user_id, music_id, level
), ratings AS (
    SELECT user_id, sum(best) AS rating, count(*) AS charts FROM bests WHERE place <= 50 GROUP BY user_id
)
SELECT user_id, rating, charts, count(*) AS plays, max(play_time) AS last_play
FROM plays JOIN ratings USING (user_id)
GROUP BY user_id, rating, charts
