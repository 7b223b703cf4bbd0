WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
sel AS (
    SELECT * FROM cw
    WHERE publication_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      AND len(list_filter(authorships, lambda a: len(list_filter(a.institutions, lambda i: i.ror = 'https://ror.example.org/0cald0r01')) > 0)) > 0
),
a AS (
    SELECT count(*)::BIGINT AS total_works, (count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS oa_works,
           coalesce(sum(cited_by_count), 0)::BIGINT AS total_citations,
           coalesce(sum(apc_list.value_usd), 0.0) AS apc_total_usd
    FROM sel
)
SELECT total_works, oa_works, coalesce((CASE WHEN (total_works) = 0 THEN NULL ELSE (((oa_works) * 2000 + (total_works)) // (2 * (total_works))) / 10.0 END), 0.0) AS oa_pct, total_citations,
       coalesce((CASE WHEN (total_works) = 0 THEN NULL ELSE (((total_citations) * 20 + (total_works)) // (2 * (total_works))) / 10.0 END), 0.0) AS avg_citations, apc_total_usd
FROM a
