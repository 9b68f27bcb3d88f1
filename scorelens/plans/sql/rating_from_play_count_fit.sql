WITH totals AS (
    SELECT user_id, sum(play_count) AS play_count FROM regions GROUP BY user_id
), points AS (
    SELECT CAST(p.player_rating AS DOUBLE) AS y, ln(CAST(t.play_count AS DOUBLE)) AS x
    FROM players p JOIN totals t ON p.user_id = t.user_id
    WHERE p.player_rating IS NOT NULL AND t.play_count > 0
)
SELECT CAST(regr_count(y, x) AS BIGINT) AS n, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS slope, regr_r2(y, x) AS r2
FROM points
