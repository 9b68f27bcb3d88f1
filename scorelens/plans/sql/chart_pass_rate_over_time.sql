WITH plays AS (
    SELECT user_id, music_id, level, achievement, CAST(date_trunc('month', play_time) AS DATE) AS month FROM score_log
    WHERE music_id IS NOT NULL AND level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000 AND play_time IS NOT NULL
),
months AS (SELECT DISTINCT music_id, level, month FROM plays)
SELECT m.music_id, m.level, m.month, count(DISTINCT p.user_id) AS players_tried,
       count(DISTINCT p.user_id) FILTER (WHERE p.achievement >= 970000) AS players_passed,
       count(DISTINCT p.user_id) FILTER (WHERE p.achievement >= 970000) / count(DISTINCT p.user_id) AS pass_rate
FROM months m JOIN plays p ON p.music_id = m.music_id AND p.level = m.level AND p.month <= m.month
GROUP BY ALL
