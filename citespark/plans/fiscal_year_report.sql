WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT id AS work_id, display_name AS title, publication_date, type,
       primary_location.source.display_name AS source_name, nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l,
       open_access.is_oa AS is_oa
FROM cw WHERE publication_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
