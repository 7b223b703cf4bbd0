WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
wbjy AS (
    SELECT nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, publication_year,
           count(*)::BIGINT AS works_total,
           (count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS works_oa,
           (count(*) - count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS works_non_oa
    FROM cw WHERE nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM wbjy
