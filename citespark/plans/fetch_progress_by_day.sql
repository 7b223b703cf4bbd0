WITH rows AS (
    SELECT 'works' AS dataset, id, CAST(timezone('UTC', retrieved_at) AS DATE) AS day FROM works
    UNION ALL
    SELECT 'cited_works', id, CAST(timezone('UTC', retrieved_at) AS DATE) FROM cited_works
),
firsts AS (SELECT dataset, id, min(day) AS day FROM rows GROUP BY 1, 2),
recs AS (SELECT dataset, day, count(*)::BIGINT AS records FROM rows GROUP BY 1, 2),
news AS (SELECT dataset, day, count(*)::BIGINT AS new_ids FROM firsts GROUP BY 1, 2)
SELECT r.dataset, r.day, r.records, coalesce(n.new_ids, 0)::BIGINT AS new_ids
FROM recs r LEFT JOIN news n ON n.dataset = r.dataset AND n.day = r.day
