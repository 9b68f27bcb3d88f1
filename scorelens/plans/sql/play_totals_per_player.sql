SELECT user_id, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count FROM regions GROUP BY user_id
