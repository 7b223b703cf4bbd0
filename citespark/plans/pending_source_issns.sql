WITH known AS (SELECT DISTINCT nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l FROM journal_sources WHERE nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), '') IS NOT NULL),
w AS (
    SELECT nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, count(DISTINCT id)::BIGINT AS used_by_works FROM works
    WHERE nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') IS NOT NULL GROUP BY 1
),
c AS (
    SELECT nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, count(DISTINCT id)::BIGINT AS used_by_cited FROM cited_works
    WHERE nullif(regexp_replace(issn_l, '^\s+|\s+$', '', 'g'), '') IS NOT NULL GROUP BY 1
)
SELECT coalesce(w.issn_l, c.issn_l) AS issn_l, coalesce(w.used_by_works, 0)::BIGINT AS used_by_works,
       coalesce(c.used_by_cited, 0)::BIGINT AS used_by_cited
FROM w FULL JOIN c ON w.issn_l = c.issn_l
WHERE coalesce(w.issn_l, c.issn_l) NOT IN (SELECT issn_l FROM known)
