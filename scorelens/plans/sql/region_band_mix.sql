WITH names(id, short, suffix) AS (VALUES (1,'北京','市'),(2,'重庆','市'),(3,'上海','市'),(4,'天津','市'),(5,'安徽','省'),(6,'福建','省'),(7,'甘肃','省'),(8,'广东','省'),(9,'贵州','省'),(10,'海南','省'),(11,'河北','省'),(12,'黑龙江','省'),(13,'河南','省'),(14,'湖北','省'),(15,'湖南','省'),(16,'江苏','省'),(17,'江西','省'),(18,'吉林','省'),(19,'辽宁','省'),(20,'青海','省'),(21,'陕西','省'),(22,'山东','省'),(23,'山西','省'),(24,'四川','省'),(26,'云南','省'),(27,'浙江','省'),(28,'广西','壮族自治区'),(29,'内蒙古','自治区'),(30,'宁夏','回族自治区'),(31,'新疆','维吾尔自治区'),(32,'西藏','自治区')),
bands AS (
    SELECT CAST(lo AS INTEGER) AS band,
           CAST(CASE WHEN lo < 13000 THEN lo + 200 ELSE lo + 100 END AS INTEGER) AS max_rating
    FROM range(1000, 16401, 100) t(lo)
),
common AS (
    SELECT user_id, region_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY play_count DESC NULLS FIRST, region_id ASC NULLS FIRST, created ASC NULLS FIRST) AS rn
        FROM regions) WHERE rn = 1 AND region_id IS NOT NULL
),
owners AS (
    SELECT c.user_id, coalesce((SELECT n.short || n.suffix FROM names n WHERE n.id = c.region_id), '未知') AS region
    FROM common c
)
SELECT o.region, b.band, count(*) AS players
FROM owners o JOIN players p ON o.user_id = p.user_id
JOIN bands b ON p.player_rating >= b.band AND p.player_rating < b.max_rating
GROUP BY ALL
