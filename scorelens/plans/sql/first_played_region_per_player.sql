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
)
SELECT * FROM first
