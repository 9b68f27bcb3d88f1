WITH flagged AS (
    SELECT b.*,
           p.user_id IS NULL AS no_player,
           p.user_id IS NOT NULL AND p.player_rating IS NULL AS null_rating,
           NOT EXISTS (SELECT 1 FROM musics m WHERE m.id = b.music_id AND m.level = b.level) AS no_chart
    FROM b50 b LEFT JOIN players p ON b.user_id = p.user_id
)
SELECT 'null_field' AS reason,
       count(*) FILTER (WHERE music_id IS NULL OR level IS NULL OR achievement IS NULL OR dx_rating IS NULL) AS rows
FROM flagged
UNION ALL SELECT 'bad_level', count(*) FILTER (WHERE level NOT BETWEEN 0 AND 5) FROM flagged
UNION ALL SELECT 'bad_achievement', count(*) FILTER (WHERE achievement NOT BETWEEN 0 AND 1010000) FROM flagged
UNION ALL SELECT 'no_player', count(*) FILTER (WHERE no_player) FROM flagged
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE null_rating) FROM flagged
UNION ALL SELECT 'no_chart', count(*) FILTER (WHERE no_chart) FROM flagged
