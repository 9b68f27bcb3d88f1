SELECT user_id, count(*) AS score_rows
FROM b50
WHERE user_id NOT IN (SELECT user_id FROM players)
GROUP BY user_id
