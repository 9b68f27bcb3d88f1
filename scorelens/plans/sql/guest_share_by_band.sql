WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
per_user AS (
    SELECT bd.band, b.user_id, count(*) AS n
    FROM b50 b JOIN players p ON b.user_id = p.user_id
    JOIN bands bd ON p.player_rating >= bd.band AND p.player_rating < bd.max_rating
    GROUP BY bd.band, b.user_id
),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY band) AS score_rows,
           row_number() OVER (PARTITION BY band ORDER BY n DESC, user_id) AS rk
    FROM per_user
)
SELECT band, CAST(score_rows AS BIGINT) AS score_rows, user_id AS top_user, n AS top_rows, n / score_rows AS top_share
FROM ranked WHERE rk = 1
