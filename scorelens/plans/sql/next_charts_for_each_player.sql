WITH bands AS (
    SELECT band,
           CAST(CASE WHEN band < 13000 THEN band + 200 ELSE band + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN band < 13000 THEN band + 200 ELSE band + 100 END / 50) AS INTEGER) AS target_rating
    FROM (SELECT DISTINCT CAST(floor(player_rating / 100) * 100 AS INTEGER) AS band
          FROM players WHERE player_rating IS NOT NULL)
),
scored AS (
    SELECT b.user_id, b.music_id, b.level, b.achievement, b.dx_rating, p.player_rating
    FROM b50 b JOIN players p ON b.user_id = p.user_id
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
),
stats AS (
    SELECT bd.band, s.music_id, s.level, count(*) AS total_player,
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
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY band
        ORDER BY difficulty NULLS FIRST, passed_players DESC, r DESC, music_id, level, music_title) AS rank
    FROM listed
),
owners AS (
    SELECT user_id, CAST(floor(player_rating / 100) * 100 AS INTEGER) AS band FROM players
    WHERE player_rating IS NOT NULL
),
passed AS (
    SELECT DISTINCT o.user_id, b.music_id, b.level
    FROM b50 b JOIN owners o ON b.user_id = o.user_id
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL AND b.achievement >= 970000
      AND b.dx_rating >= CAST(floor(CASE WHEN o.band < 13000 THEN o.band + 200 ELSE o.band + 100 END / 50) AS INTEGER)
),
entries AS (
    SELECT o.user_id, k.rank AS list_rank, k.music_id, k.level, k.music_title, k.difficulty
    FROM owners o JOIN ranked k ON k.band = o.band
    WHERE k.rank <= 150
      AND NOT EXISTS (SELECT 1 FROM passed s WHERE s.user_id = o.user_id AND s.music_id = k.music_id AND s.level = k.level)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, CAST(list_rank AS INTEGER) AS list_rank, music_id, level, music_title, difficulty
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY list_rank) AS rank FROM entries)