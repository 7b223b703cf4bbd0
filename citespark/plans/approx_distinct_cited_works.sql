WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
cc AS (SELECT * FROM cited_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
refs AS (
    SELECT DISTINCT cw.id AS citing_work_id, nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') AS cited_id, cw.publication_year AS citing_year,
           coalesce(cw.open_access.is_oa, false) AS citing_is_oa
    FROM cw, unnest(cw.referenced_works) AS t(r)
    WHERE nullif(regexp_replace(r, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
),
edges AS (
    SELECT refs.*, cc.id IS NOT NULL AS resolved, nullif(regexp_replace(cc.issn_l, '^\s+|\s+$', '', 'g'), '') AS cited_issn_l, cc.publication_year AS cited_year
    FROM refs LEFT JOIN cc ON cc.id = refs.cited_id
),
counted AS (SELECT * FROM edges WHERE resolved AND cited_issn_l IS NOT NULL)
SELECT cited_issn_l AS issn_l, count(*)::BIGINT AS edges, count(DISTINCT cited_id)::DOUBLE AS distinct_cited
FROM counted GROUP BY 1
