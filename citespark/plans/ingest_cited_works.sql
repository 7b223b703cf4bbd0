WITH cc AS (SELECT * FROM cited_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT id AS cited_id, nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, (CASE WHEN regexp_matches(source_name, '^\s*$') THEN NULL ELSE source_name END) AS source_name, publication_year, is_oa,
       (CASE WHEN regexp_matches(type, '^\s*$') THEN NULL ELSE type END) AS type, timezone('UTC', retrieved_at) AS retrieved_at
FROM cc
