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
),
reached AS (
    SELECT music_id, level, band, score_rows, passed_rows,
           row_number() OVER (PARTITION BY music_id, level ORDER BY band) AS rn
    FROM per_chart WHERE passed_rows >= 0.5 * score_rows
),
counted AS (SELECT music_id, level, count(*) AS bands FROM per_chart GROUP BY ALL)
SELECT c.music_id, c.level, c.bands, r.band AS reach_band, r.score_rows, r.passed_rows
FROM counted c LEFT JOIN reached r ON c.music_id = r.music_id AND c.level = r.level AND r.rn = 1
