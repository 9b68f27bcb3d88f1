WITH plays AS (
    SELECT user_id, music_id, level, dx_rating, CAST(date_trunc('month', play_time) AS DATE) AS month FROM score_log
    WHERE music_id IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000
      AND dx_rating IS NOT NULL AND play_time IS NOT NULL
),
months AS (SELECT DISTINCT user_id, month FROM plays),
best AS (
    SELECT m.user_id, m.month, p.music_id, p.level, max(p.dx_rating) AS best
    FROM months m JOIN plays p ON p.user_id = m.user_id AND p.month <= m.month
    GROUP BY m.user_id, m.month, p.music_id, p.level
    QUALIFY row_number() OVER (PARTITION BY m.user_id, m.month ORDER BY max(p.dx_rating) DESC) <= 50
)
SELECT user_id, month, CAST(sum(best) AS BIGINT) AS rating, count(*) AS charts FROM best GROUP BY ALL
