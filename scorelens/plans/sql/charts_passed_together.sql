WITH passes AS (
    SELECT DISTINCT user_id, music_id, level FROM b50
    WHERE achievement >= 970000 AND music_id IS NOT NULL AND level IS NOT NULL
),
totals AS (SELECT music_id, level, count(*) AS players FROM passes GROUP BY ALL),
pairs AS (
    SELECT a.music_id, a.level, b.music_id AS other_music_id, b.level AS other_level, count(*) AS common_players
    FROM passes a JOIN passes b ON a.user_id = b.user_id AND (a.music_id, a.level) <> (b.music_id, b.level)
    GROUP BY ALL
),
ranked AS (
    SELECT p.*, p.common_players / (t.players + o.players - p.common_players) AS similarity
    FROM pairs p JOIN totals t USING (music_id, level)
    JOIN totals o ON o.music_id = p.other_music_id AND o.level = p.other_level
)
SELECT music_id, level,
       row_number() OVER (PARTITION BY music_id, level ORDER BY similarity DESC, other_music_id, other_level) AS rank,
       other_music_id, other_level, common_players, similarity
FROM ranked QUALIFY rank <= 150
