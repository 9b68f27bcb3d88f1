-- The best rising curve has, at each rating, the largest over all starts of the smallest average from there on.
WITH tried AS (
    SELECT user_id, music_id, level, max((achievement >= 970000)::int) AS passed
    FROM score_log
    WHERE music_id IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
    GROUP BY ALL
), counts AS (
    SELECT music_id, level, player_rating AS rating, count(*) AS players, sum(passed) AS passed
    FROM tried JOIN players USING (user_id) WHERE player_rating IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT *, sum(players) OVER w AS all_players, sum(passed) OVER w AS all_passed
    FROM counts WINDOW w AS (PARTITION BY music_id, level ORDER BY rating)
), averages AS (
    SELECT a.music_id, a.level, a.rating AS start, b.rating AS stop,
           (b.all_passed - a.all_passed + a.passed) / (b.all_players - a.all_players + a.players) AS average
    FROM sums a JOIN sums b ON a.music_id = b.music_id AND a.level = b.level AND a.rating <= b.rating
), smallest AS (
    SELECT c.music_id, c.level, c.rating, v.start, min(average) AS average
    FROM counts c JOIN averages v ON c.music_id = v.music_id AND c.level = v.level AND c.rating BETWEEN start AND stop
    GROUP BY ALL
), curve AS (
    SELECT music_id, level, rating, max(average) AS chance FROM smallest GROUP BY ALL
)
SELECT music_id, level, min(rating) AS rating_from, max(rating) AS rating_to, sum(players) AS players,
       sum(passed) AS passed, sum(passed) / sum(players) AS pass_chance
FROM curve JOIN counts USING (music_id, level, rating)
GROUP BY music_id, level, chance
