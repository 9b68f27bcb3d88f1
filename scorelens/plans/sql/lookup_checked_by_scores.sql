WITH targets AS (
    SELECT DISTINCT floor((lo + CASE WHEN lo < 13000 THEN 200 ELSE 100 END) / 50)::int AS target_rating FROM range(1000, 16401, 100) t(lo)
), constants AS (
    SELECT DISTINCT id AS music_id, level, difficulty FROM musics WHERE difficulty IS NOT NULL
), scores AS (
    SELECT difficulty, achievement, dx_rating
    FROM b50 JOIN constants USING (music_id, level)
    WHERE level BETWEEN 0 AND 5 AND achievement BETWEEN 0 AND 1010000 AND dx_rating IS NOT NULL
), demands AS (
    SELECT target_rating, difficulty,
           (SELECT arg_min(achievement, row_no) FROM rating_table r
            WHERE r.target_rating = t.target_rating AND r.difficulty <= d.difficulty) AS lookup_achievement
    FROM targets t, (SELECT DISTINCT difficulty FROM scores) d
)
SELECT target_rating, difficulty, lookup_achievement,
       min(achievement) FILTER (dx_rating >= target_rating) AS lowest_achievement,
       count(*) FILTER (achievement >= lookup_achievement AND dx_rating < target_rating) AS contradictions
FROM demands JOIN scores USING (difficulty)
GROUP BY target_rating, difficulty, lookup_achievement
