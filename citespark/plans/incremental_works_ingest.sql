WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT id AS work_id, display_name AS title, nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l,
       open_access.is_oa AS is_oa, cited_by_count, publication_year, timezone('UTC', retrieved_at) AS retrieved_at
FROM cw
