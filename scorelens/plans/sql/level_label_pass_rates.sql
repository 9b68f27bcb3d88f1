WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
scored AS (
    SELECT b.*, p.player_rating FROM b50 b JOIN players p ON b.user_id = p.user_id
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
),
per_chart AS (
    SELECT bd.band, s.music_id, s.level, count(*) AS score_rows,
           count(*) FILTER (WHERE s.achievement >= 970000 AND s.dx_rating >= bd.target_rating) AS passed_rows
    FROM scored s JOIN bands bd ON s.player_rating >= bd.band AND s.player_rating < bd.max_rating
    GROUP BY ALL
)
SELECT band,
       CASE level WHEN 0 THEN 'EASY' WHEN 1 THEN 'ADVANCED' WHEN 2 THEN 'EXPERT'
                  WHEN 3 THEN 'MASTER' WHEN 4 THEN 'RE:MASTER' WHEN 5 THEN 'UTAGE' END AS level_name,
       count(*) AS charts, CAST(sum(score_rows) AS BIGINT) AS score_rows,
       CAST(sum(passed_rows) AS BIGINT) AS passed_rows, sum(passed_rows) / sum(score_rows) AS pass_rate
FROM per_chart
GROUP BY ALL
