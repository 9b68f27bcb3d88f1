WITH listings AS (
    SELECT DISTINCT id AS music_id, name AS music_title, level, difficulty FROM musics
), labelled AS (
    SELECT *,
           CASE level WHEN 0 THEN 'EASY' WHEN 1 THEN 'ADVANCED' WHEN 2 THEN 'EXPERT'
                      WHEN 3 THEN 'MASTER' WHEN 4 THEN 'RE:MASTER' WHEN 5 THEN 'UTAGE' END AS level_name
    FROM listings
)
SELECT music_id, music_title, level, difficulty, level_name,
       CASE level_name WHEN 'EASY' THEN '#66d85b' WHEN 'ADVANCED' THEN '#fed652' WHEN 'EXPERT' THEN '#fa6a7d'
                       WHEN 'MASTER' THEN '#a147eb' WHEN 'RE:MASTER' THEN '#a777d6' END AS color,
       CAST(difficulty AS VARCHAR) AS difficulty_text,
       CAST(CAST(trunc(difficulty) AS INTEGER) AS VARCHAR)
           || CASE WHEN (difficulty * 10) % 10 >= 6 THEN '+' ELSE '' END AS difficulty_category,
       CASE WHEN music_id > 10000 THEN 'DX' ELSE 'SD' END AS chart_type,
       'https://example.invalid/jacket/' || CAST(((music_id % 10000) + 10000) % 10000 AS VARCHAR) || '.png' AS cover_pic
FROM labelled
