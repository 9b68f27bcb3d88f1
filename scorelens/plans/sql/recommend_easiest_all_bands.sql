WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
scored AS (
    SELECT b.user_id, b.music_id, b.level, b.achievement, b.dx_rating, p.player_rating
    FROM b50 b JOIN players p ON b.user_id = p.user_id
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
),
stats AS (
    SELECT bd.band, bd.target_rating, s.music_id, s.level, count(*) AS total_player,
           count(*) FILTER (WHERE s.achievement >= 970000 AND s.dx_rating >= bd.target_rating) AS passed_players
    FROM scored s JOIN bands bd ON s.player_rating >= bd.band AND s.player_rating < bd.max_rating
    GROUP BY ALL
    HAVING passed_players > 0 AND passed_players < total_player
),
listed AS (
    SELECT st.*, l.music_title, l.difficulty,
           round_even(100.0::DOUBLE * st.passed_players / st.total_player, 2) AS r
    FROM stats st JOIN (SELECT DISTINCT id AS music_id, name AS music_title, level, difficulty FROM musics) l
        ON st.music_id = l.music_id AND st.level = l.level
),
titles AS (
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
),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY band ORDER BY difficulty NULLS FIRST, passed_players DESC, r DESC, music_id, level, music_title) AS rank FROM listed) WHERE rank <= 150),
x AS (SELECT t.*, (SELECT arg_min(rt.achievement, rt.row_no) FROM rating_table rt
             WHERE rt.target_rating = t.target_rating AND rt.difficulty <= t.difficulty) AS need FROM top t)
SELECT x.band, CAST(x.rank AS INTEGER) AS rank,
       CASE x.level WHEN 0 THEN 'EASY' WHEN 1 THEN 'ADVANCED' WHEN 2 THEN 'EXPERT'
            WHEN 3 THEN 'MASTER' WHEN 4 THEN 'RE:MASTER' WHEN 5 THEN 'UTAGE' END AS level,
       x.music_title,
       CAST(x.difficulty AS VARCHAR) AS difficulty,
       CAST(x.r AS VARCHAR) || '%' AS pass_rate,
       x.passed_players,
       x.music_id,
       substr(CAST(x.need AS VARCHAR), 1, greatest(length(CAST(x.need AS VARCHAR)) - 4, 0))
           || '.' || right(CAST(x.need AS VARCHAR), 4) || '%' AS nessacary,
       CASE x.level WHEN 0 THEN '#66d85b' WHEN 1 THEN '#fed652' WHEN 2 THEN '#fa6a7d'
                    WHEN 3 THEN '#a147eb' WHEN 4 THEN '#a777d6' END AS color,
       'https://example.invalid/jacket/' || CAST(((x.music_id % 10000) + 10000) % 10000 AS VARCHAR) || '.png' AS cover_pic,
       i.initial || ' / '
           || CAST(CAST(trunc(x.difficulty) AS INTEGER) AS VARCHAR)
           || CASE WHEN (x.difficulty * 10) % 10 >= 6 THEN '+' ELSE '' END
           || ' / ' || CASE WHEN x.music_id > 10000 THEN 'DX' ELSE 'SD' END AS hint
FROM x LEFT JOIN initials i ON i.music_title = x.music_title
