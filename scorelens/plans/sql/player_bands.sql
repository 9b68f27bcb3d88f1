WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
)
SELECT p.user_id, bd.band, bd.max_rating, bd.target_rating
FROM players p JOIN bands bd ON p.player_rating >= bd.band AND p.player_rating < bd.max_rating
