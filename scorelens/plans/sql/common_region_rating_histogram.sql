WITH names(id, short, suffix) AS (VALUES (1,'北京','市'),(2,'重庆','市'),(3,'上海','市'),(4,'天津','市'),(5,'安徽','省'),(6,'福建','省'),(7,'甘肃','省'),(8,'广东','省'),(9,'贵州','省'),(10,'海南','省'),(11,'河北','省'),(12,'黑龙江','省'),(13,'河南','省'),(14,'湖北','省'),(15,'湖南','省'),(16,'江苏','省'),(17,'江西','省'),(18,'吉林','省'),(19,'辽宁','省'),(20,'青海','省'),(21,'陕西','省'),(22,'山东','省'),(23,'山西','省'),(24,'四川','省'),(26,'云南','省'),(27,'浙江','省'),(28,'广西','壮族自治区'),(29,'内蒙古','自治区'),(30,'宁夏','回族自治区'),(31,'新疆','维吾尔自治区'),(32,'西藏','自治区')),
common AS (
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
SELECT CASE WHEN c.region_id IS NULL THEN NULL ELSE coalesce((SELECT n.short || n.suffix FROM names n WHERE n.id = c.region_id), '未知') END AS region_name,
       CAST(floor(p.player_rating / 100) * 100 AS INTEGER) AS bin_start, count(*) AS players
FROM common c JOIN players p ON c.user_id = p.user_id
WHERE p.player_rating >= 0 AND p.player_rating < 16500
GROUP BY 1, 2
