WITH picks AS (
    SELECT user_id,
           first(region_id ORDER BY play_count DESC NULLS FIRST, region_id NULLS FIRST) AS common,
           first(region_id ORDER BY created NULLS FIRST, region_id NULLS FIRST) AS start
    FROM regions GROUP BY user_id
),
labelled AS (
    SELECT common, start,
           CASE WHEN common BETWEEN 1 AND 32 AND common <> 25 THEN common WHEN common IS NULL THEN -2 ELSE -1 END AS common_name,
           CASE WHEN start BETWEEN 1 AND 32 AND start <> 25 THEN start WHEN start IS NULL THEN -2 ELSE -1 END AS start_name
    FROM picks
),
totals AS (SELECT user_id, coalesce(sum(play_count), 0) AS plays FROM regions GROUP BY user_id)
SELECT 'region_common' AS report, count(DISTINCT common_name) AS rows, count(*) AS total FROM labelled
UNION ALL SELECT 'region_first', count(DISTINCT start_name), count(*) FROM labelled
UNION ALL SELECT 'region_mismatch', count(*), count(*) FROM labelled WHERE common <> start
UNION ALL SELECT 'pc_rating', count(*), CAST(coalesce(sum(plays), 0) AS BIGINT) FROM players JOIN totals USING (user_id)
UNION ALL SELECT 'rating_below_10000', 100, count(*) FROM players WHERE player_rating >= 0 AND player_rating < 10000
UNION ALL SELECT 'rating_from_10000', 65, count(*) FROM players WHERE player_rating >= 10000 AND player_rating < 16500
