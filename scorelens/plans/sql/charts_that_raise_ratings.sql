-- A player's rating before a play and with it: the 50 best charts of all earlier plays, without and with this one.
WITH plays AS (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT DISTINCT user_id, music_id, level, achievement, dx_rating, play_time FROM score_log)
    WHERE level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
      AND music_id IS NOT NULL AND dx_rating IS NOT NULL AND play_time IS NOT NULL
), bests AS (
    SELECT p.id, e.music_id, e.level, max(e.dx_rating) AS best
    FROM plays p JOIN plays e ON e.user_id = p.user_id AND e.play_time < p.play_time
    GROUP BY ALL
), before AS (
    SELECT id, sum(best) AS rating
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY best DESC) AS place FROM bests)
    WHERE place <= 50 GROUP BY id HAVING count(*) = 50
), with_play AS (
    SELECT id, music_id, level, max(best) AS best
    FROM (SELECT * FROM bests UNION ALL SELECT id, music_id, level, dx_rating FROM plays) GROUP BY ALL
), after AS (
    SELECT id, sum(best) AS rating
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY best DESC) AS place FROM with_play)
    WHERE place <= 50 GROUP BY id
), bands AS (
    SELECT lo AS band, lo + CASE WHEN lo < 13000 THEN 200 ELSE 100 END AS hi FROM range(1000, 16401, 100) t(lo)
)
SELECT band, music_id, level, count(*) AS plays, count(*) FILTER (a.rating > b.rating) AS raises,
       sum(a.rating - b.rating) AS total_gain, sum(a.rating - b.rating) / count(*) AS mean_gain
FROM before b JOIN after a USING (id) JOIN plays USING (id) JOIN bands ON b.rating >= band AND b.rating < hi
GROUP BY band, music_id, level
