WITH names(id, short, suffix) AS (VALUES (1,'北京','市'),(2,'重庆','市'),(3,'上海','市'),(4,'天津','市'),(5,'安徽','省'),(6,'福建','省'),(7,'甘肃','省'),(8,'广东','省'),(9,'贵州','省'),(10,'海南','省'),(11,'河北','省'),(12,'黑龙江','省'),(13,'河南','省'),(14,'湖北','省'),(15,'湖南','省'),(16,'江苏','省'),(17,'江西','省'),(18,'吉林','省'),(19,'辽宁','省'),(20,'青海','省'),(21,'陕西','省'),(22,'山东','省'),(23,'山西','省'),(24,'四川','省'),(26,'云南','省'),(27,'浙江','省'),(28,'广西','壮族自治区'),(29,'内蒙古','自治区'),(30,'宁夏','回族自治区'),(31,'新疆','维吾尔自治区'),(32,'西藏','自治区')),
common AS (
    SELECT user_id, region_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY play_count DESC NULLS FIRST, region_id ASC NULLS FIRST, created ASC NULLS FIRST) AS rn
        FROM regions) WHERE rn = 1 AND region_id IS NOT NULL
),
owners AS (
    SELECT c.user_id, coalesce((SELECT n.short || n.suffix FROM names n WHERE n.id = c.region_id), '未知') AS region
    FROM common c
),
bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating,
           CAST(floor(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END / 50) AS INTEGER) AS target_rating
    FROM range(1000, 16401, 100) t(lo)
),
scored AS (
    SELECT b.user_id, b.music_id, b.level, b.achievement, b.dx_rating, p.player_rating, o.region
    FROM b50 b JOIN players p ON b.user_id = p.user_id JOIN owners o ON o.user_id = p.user_id
    WHERE b.music_id IS NOT NULL AND b.level IS NOT NULL
),
stats AS (
    SELECT s.region, bd.band, bd.target_rating, s.music_id, s.level, count(*) AS total_player,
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY region, band ORDER BY passed_players DESC, r DESC, music_id, level, music_title, difficulty NULLS FIRST) AS rank FROM listed)
SELECT region, band, CAST(rank AS INTEGER) AS rank, music_id, level, music_title, difficulty, passed_players,
       CAST(r AS VARCHAR) || '%' AS pass_rate
FROM ranked WHERE rank <= 150
