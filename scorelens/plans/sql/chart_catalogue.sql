SELECT DISTINCT id AS music_id, name AS music_title, level, difficulty
FROM musics
