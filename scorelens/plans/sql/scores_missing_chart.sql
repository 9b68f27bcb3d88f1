SELECT b.music_id, b.level, count(*) AS score_rows, count(DISTINCT b.user_id) AS players
FROM b50 b
WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM musics m WHERE m.id = b.music_id AND m.level = b.level)
GROUP BY b.music_id, b.level
