-- Serving directory: id, name, expertise list and spoken languages of the first 100 brokers by id.
SELECT broker_id, broker_id AS name,
  list_filter([CASE WHEN expertise_auto = 1 THEN 'Auto' END, CASE WHEN expertise_home = 1 THEN 'Home' END,
               CASE WHEN expertise_bundle = 1 THEN 'Bundle' END], lambda x: x IS NOT NULL) AS expertise,
  CASE WHEN languages IS NULL THEN ['English']
       ELSE list_filter(list_transform(string_split(languages, ','), lambda x: trim(x)), lambda x: x <> '') END AS languages
FROM brokers ORDER BY broker_id LIMIT 100
