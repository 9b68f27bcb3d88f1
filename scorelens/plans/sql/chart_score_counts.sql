SELECT music_id, level, count(*) AS score_rows,
       count(*) FILTER (WHERE achievement >= 970000) AS rows_970000,
       count(DISTINCT user_id) AS players
FROM b50
WHERE music_id IS NOT NULL AND level IS NOT NULL
GROUP BY music_id, level
