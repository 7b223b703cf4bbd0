WITH cc AS (SELECT * FROM cited_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT id AS cited_id, nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, publication_year, is_oa, timezone('UTC', retrieved_at) AS retrieved_at FROM cc
