-- Whole-row repeats beyond the first copy per raw table (set operations treat NULL as equal).
WITH l AS (SELECT * FROM leads EXCEPT ALL SELECT DISTINCT * FROM leads),
b AS (SELECT * FROM brokers EXCEPT ALL SELECT DISTINCT * FROM brokers),
a AS (SELECT * FROM assignments EXCEPT ALL SELECT DISTINCT * FROM assignments),
c AS (SELECT * FROM counterfactual EXCEPT ALL SELECT DISTINCT * FROM counterfactual)
SELECT 'leads' AS table_name, (SELECT count(*) FROM l)::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM l))::BIGINT AS groups
UNION ALL SELECT 'brokers', (SELECT count(*) FROM b), (SELECT count(*) FROM (SELECT DISTINCT * FROM b))
UNION ALL SELECT 'assignments', (SELECT count(*) FROM a), (SELECT count(*) FROM (SELECT DISTINCT * FROM a))
UNION ALL SELECT 'counterfactual', (SELECT count(*) FROM c), (SELECT count(*) FROM (SELECT DISTINCT * FROM c))
