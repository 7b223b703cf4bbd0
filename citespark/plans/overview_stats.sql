WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
a AS (
    SELECT count(*)::BIGINT AS total_works,
           (count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS oa_works,
           coalesce(sum(cited_by_count), 0)::BIGINT AS total_citations_received,
           count(DISTINCT nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), ''))::BIGINT AS distinct_journals_published_in
    FROM cw
)
SELECT total_works, oa_works, coalesce((CASE WHEN (total_works) = 0 THEN NULL ELSE (((oa_works) * 2000 + (total_works)) // (2 * (total_works))) / 10.0 END), 0.0) AS oa_pct,
       total_citations_received,
       coalesce((CASE WHEN (total_works) = 0 THEN NULL ELSE (((total_citations_received) * 20 + (total_works)) // (2 * (total_works))) / 10.0 END), 0.0) AS avg_citations_per_work,
       distinct_journals_published_in
FROM a
