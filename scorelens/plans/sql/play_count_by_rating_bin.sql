WITH totals AS (
    SELECT user_id, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count FROM regions GROUP BY user_id
), points AS (
    SELECT p.player_rating, t.play_count FROM players p JOIN totals t ON p.user_id = t.user_id
)
SELECT CAST(b AS INTEGER) AS bin_start, CAST(b + 100 AS INTEGER) AS bin_end,
       count(pt.play_count) AS players,
       CAST(coalesce(sum(pt.play_count), 0) AS BIGINT) AS total_plays,
       CASE WHEN count(pt.play_count) > 0 THEN sum(pt.play_count) / count(pt.play_count) END AS mean_plays
FROM range(0, 16500, 100) t(b)
LEFT JOIN points pt ON pt.player_rating >= b AND pt.player_rating < b + 100
GROUP BY b
