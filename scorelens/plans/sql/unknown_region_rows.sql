SELECT region_id, count(*) AS rows, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS plays
FROM regions
WHERE region_id IS NULL OR region_id NOT IN (1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20,21,22,23,24,26,27,28,29,30,31,32)
GROUP BY region_id
