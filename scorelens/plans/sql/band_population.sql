WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
member AS (
    SELECT bd.band, p.user_id FROM players p JOIN bands bd ON p.player_rating >= bd.band AND p.player_rating < bd.max_rating
)
SELECT bd.band, bd.max_rating, bd.target_rating,
       (SELECT count(*) FROM member m WHERE m.band = bd.band) AS players,
       (SELECT count(*) FROM member m JOIN b50 b ON b.user_id = m.user_id WHERE m.band = bd.band) AS score_rows
FROM bands bd
