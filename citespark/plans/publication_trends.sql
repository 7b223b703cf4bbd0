WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT publication_year AS year, count(*)::BIGINT AS count FROM cw WHERE publication_year IS NOT NULL GROUP BY 1
