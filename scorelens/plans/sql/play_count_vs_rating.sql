WITH totals AS (
    SELECT user_id, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count FROM regions GROUP BY user_id
)
SELECT p.player_rating, t.play_count FROM players p JOIN totals t ON p.user_id = t.user_id
