SELECT row_no, target_rating, difficulty, achievement,
       substr(CAST(achievement AS VARCHAR), 1, greatest(length(CAST(achievement AS VARCHAR)) - 4, 0))
           || '.' || right(CAST(achievement AS VARCHAR), 4) || '%' AS achievement_text
FROM rating_table
