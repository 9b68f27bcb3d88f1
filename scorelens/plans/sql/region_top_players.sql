WITH common AS (
    SELECT user_id, region_id, play_count, created FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY play_count DESC NULLS FIRST, region_id ASC NULLS FIRST, created ASC NULLS FIRST) AS rn
        FROM regions) WHERE rn = 1
), first AS (
    SELECT user_id, region_id, play_count, created FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY created ASC NULLS FIRST, region_id ASC NULLS FIRST, play_count DESC NULLS FIRST) AS rn
        FROM regions) WHERE rn = 1
),
rated AS (
    SELECT c.region_id, p.user_id, p.player_rating,
           row_number() OVER (PARTITION BY c.region_id ORDER BY p.player_rating DESC, p.user_id) AS rank
    FROM common c JOIN players p ON c.user_id = p.user_id
    WHERE c.region_id IS NOT NULL AND p.player_rating IS NOT NULL
)
SELECT region_id, CAST(rank AS INTEGER) AS rank, user_id, player_rating FROM rated WHERE rank <= 10
