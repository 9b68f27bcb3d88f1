WITH names(id, short, suffix) AS (VALUES (1,'北京','市'),(2,'重庆','市'),(3,'上海','市'),(4,'天津','市'),(5,'安徽','省'),(6,'福建','省'),(7,'甘肃','省'),(8,'广东','省'),(9,'贵州','省'),(10,'海南','省'),(11,'河北','省'),(12,'黑龙江','省'),(13,'河南','省'),(14,'湖北','省'),(15,'湖南','省'),(16,'江苏','省'),(17,'江西','省'),(18,'吉林','省'),(19,'辽宁','省'),(20,'青海','省'),(21,'陕西','省'),(22,'山东','省'),(23,'山西','省'),(24,'四川','省'),(26,'云南','省'),(27,'浙江','省'),(28,'广西','壮族自治区'),(29,'内蒙古','自治区'),(30,'宁夏','回族自治区'),(31,'新疆','维吾尔自治区'),(32,'西藏','自治区'))
SELECT CASE WHEN r.region_id IS NULL THEN NULL ELSE coalesce((SELECT n.short || n.suffix FROM names n WHERE n.id = r.region_id), '未知') END AS region_name, count(*) AS rows, count(DISTINCT r.user_id) AS users,
       CAST(coalesce(sum(r.play_count), 0) AS BIGINT) AS plays
FROM regions r
GROUP BY 1
