WITH owners AS (
    SELECT user_id, CAST(floor(player_rating / 100) * 100 AS INTEGER) AS band FROM players
    WHERE player_rating IS NOT NULL
),
targets AS (
    SELECT user_id, band,
           CAST(floor(CASE WHEN band + 100 < 13000 THEN band + 300 ELSE band + 200 END / 50) AS INTEGER) AS next_target
    FROM owners
),
per_chart AS (
    SELECT user_id, music_id, level, max(dx_rating) AS best,
           max(dx_rating) FILTER (WHERE achievement >= 970000) AS best_pass
    FROM b50 WHERE music_id IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
),
per_player AS (
    SELECT t.user_id, count(*) AS charts,
           count(*) FILTER (WHERE c.best_pass >= t.next_target) AS ready_charts,
           avg(CASE WHEN c.best IS NOT NULL THEN greatest(t.next_target - c.best, 0) END) AS mean_shortfall
    FROM per_chart c JOIN targets t ON c.user_id = t.user_id
    GROUP BY t.user_id
)
SELECT t.user_id, t.band, t.next_target, CAST(coalesce(p.charts, 0) AS BIGINT) AS charts,
       CAST(coalesce(p.ready_charts, 0) AS BIGINT) AS ready_charts, p.mean_shortfall
FROM targets t LEFT JOIN per_player p ON t.user_id = p.user_id
