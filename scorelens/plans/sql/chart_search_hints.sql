WITH listings AS (
    SELECT DISTINCT id AS music_id, name AS music_title, level, difficulty FROM musics
), titles AS (
    SELECT DISTINCT name AS music_title FROM musics
), longest AS (
    SELECT t.music_title, arg_max(r.reading, length(r.surface)) AS reading
    FROM titles t LEFT JOIN readings r ON starts_with(t.music_title, r.surface)
    GROUP BY t.music_title
), initials AS (
    SELECT music_title,
           CASE
               WHEN length(music_title) = 0 THEN NULL
               WHEN unicode(substr(music_title, 1, 1)) < 128 THEN substr(music_title, 1, 1)
               WHEN reading IS NOT NULL THEN substr(reading, 1, 1)
               WHEN unicode(substr(music_title, 1, 1)) BETWEEN 12449 AND 12534
                   THEN chr(unicode(substr(music_title, 1, 1)) - 96)
               ELSE substr(music_title, 1, 1)
           END AS initial
    FROM longest
)
SELECT l.music_id, l.music_title, l.level, l.difficulty,
       i.initial || ' / '
           || CAST(CAST(trunc(l.difficulty) AS INTEGER) AS VARCHAR)
           || CASE WHEN (l.difficulty * 10) % 10 >= 6 THEN '+' ELSE '' END
           || ' / ' || CASE WHEN l.music_id > 10000 THEN 'DX' ELSE 'SD' END AS hint
FROM listings l JOIN initials i USING (music_title)
