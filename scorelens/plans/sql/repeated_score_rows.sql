SELECT user_id, music_id, level, achievement, dx_rating, count(*) AS copies
FROM b50
GROUP BY ALL
HAVING count(*) >= 2
