SELECT user_id, player_rating
FROM players p
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.user_id = p.user_id)
