WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT rank, name AS status, count FROM (
    SELECT *, (row_number() OVER (ORDER BY count DESC, name))::INTEGER AS rank FROM (SELECT coalesce(open_access.oa_status, 'closed') AS name, count(*)::BIGINT AS count FROM cw GROUP BY 1)
) WHERE rank <= 10
