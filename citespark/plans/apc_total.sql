WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT coalesce(sum(coalesce(apc_list.value_usd, 0.0)), 0.0) AS apc_total_usd,
       count(apc_list.value_usd)::BIGINT AS works_with_apc
FROM cw
