-- strip_accents equals decomposing and dropping marks for every script but Hangul.
WITH folded AS (
  SELECT id AS customer_id, city,
         translate(strip_accents(city), 'ABCDEFGHIJKLMNOPQRSTUVWXYZı', 'abcdefghijklmnopqrstuvwxyzi') AS plain
  FROM shop_customers
), keyed AS (
  SELECT customer_id, city, nullif(regexp_replace(trim(plain, ' '), ' +', ' ', 'g'), '') AS city_key FROM folded
), spellings AS (
  SELECT city_key, city, count(*) AS customers FROM keyed GROUP BY ALL
), standards AS (
  SELECT city_key, first(city ORDER BY customers DESC, city) AS standard_city FROM spellings GROUP BY ALL
)
SELECT keyed.*, standard_city FROM keyed LEFT JOIN standards USING (city_key)
