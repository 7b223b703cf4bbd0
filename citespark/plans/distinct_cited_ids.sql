WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
refs AS (SELECT DISTINCT cw.id AS work_id, nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') AS cited_id FROM cw, unnest(cw.referenced_works) AS t(r) WHERE nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') IS NOT NULL)
SELECT cited_id, count(*)::BIGINT AS citing_works FROM refs GROUP BY 1
