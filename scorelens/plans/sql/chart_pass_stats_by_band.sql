WITH bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
scored AS (
    SELECT b.user_id, b.music_id, b.level, b.achievement, b.dx_rating, p.player_rating
    FROM b50 b JOIN players p ON b.user_id = p.user_id
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
),
stats AS (
    SELECT bd.band, bd.target_rating, s.music_id, s.level, count(*) AS total_player,
           count(*) FILTER (WHERE s.achievement >= 970000 AND s.dx_rating >= bd.target_rating) AS passed_players
    FROM scored s JOIN bands bd ON s.player_rating >= bd.band AND s.player_rating < bd.max_rating
    GROUP BY ALL
    HAVING passed_players > 0 AND passed_players < total_player
),
listed AS (
    SELECT st.*, l.music_title, l.difficulty,
           round_even(100.0::DOUBLE * st.passed_players / st.total_player, 2) AS r
    FROM stats st JOIN (SELECT DISTINCT id AS music_id, name AS music_title, level, difficulty FROM musics) l
        ON st.music_id = l.music_id AND st.level = l.level
)
SELECT band, target_rating, music_id, level, total_player, passed_players,
       passed_players / total_player AS pass_rate
FROM stats
