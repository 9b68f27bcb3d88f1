WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
d AS (SELECT DISTINCT difficulty FROM musics WHERE difficulty IS NOT NULL),
t AS (SELECT bd.band, bd.target_rating, d.difficulty FROM bands bd, d),
x AS (SELECT t.band, t.difficulty, (SELECT arg_min(rt.achievement, rt.row_no) FROM rating_table rt
             WHERE rt.target_rating = t.target_rating AND rt.difficulty <= t.difficulty) AS need FROM t)
SELECT band, difficulty,
       substr(CAST(need AS VARCHAR), 1, greatest(length(CAST(need AS VARCHAR)) - 4, 0))
           || '.' || right(CAST(need AS VARCHAR), 4) || '%' AS nessacary
FROM x
