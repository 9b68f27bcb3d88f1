SELECT b.user_id, b.music_id, b.level, b.achievement, b.dx_rating, p.player_rating
FROM b50 b JOIN players p ON b.user_id = p.user_id
