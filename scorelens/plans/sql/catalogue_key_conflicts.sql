WITH listings AS (
    SELECT id, level, count(*) AS listings
    FROM (SELECT DISTINCT id, name, level, difficulty FROM musics)
    GROUP BY id, level
), raw AS (
    SELECT id, level, count(*) AS raw_rows FROM musics GROUP BY id, level
)
SELECT l.id AS music_id, l.level, CAST(l.listings AS BIGINT) AS listings, CAST(r.raw_rows AS BIGINT) AS raw_rows
FROM listings l JOIN raw r USING (id, level)
WHERE l.listings >= 2
