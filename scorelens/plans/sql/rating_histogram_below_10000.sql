SELECT CAST(b AS INTEGER) AS bin_start, CAST(b + 100 AS INTEGER) AS bin_end,
       CAST(b AS VARCHAR) || '-' || CAST(b + 100 AS VARCHAR) AS label,
       (SELECT count(*) FROM players p WHERE p.player_rating >= b AND p.player_rating < b + 100) AS count
FROM range(0, 10000, 100) t(b)
