SELECT 'works' AS dataset, timezone('UTC', max(retrieved_at)) AS retrieved_at, count(DISTINCT id)::BIGINT AS records FROM works
UNION ALL
SELECT 'cited_works', timezone('UTC', max(retrieved_at)), count(DISTINCT id)::BIGINT FROM cited_works
UNION ALL
SELECT 'journal_sources', timezone('UTC', max(retrieved_at)), count(DISTINCT id)::BIGINT FROM journal_sources
