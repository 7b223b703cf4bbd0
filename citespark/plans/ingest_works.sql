WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT id AS work_id, (CASE WHEN regexp_matches(display_name, '^\s*$') THEN NULL ELSE display_name END) AS title, publication_year, publication_date, (CASE WHEN regexp_matches(type, '^\s*$') THEN NULL ELSE type END) AS type,
       nullif(regexp_replace(primary_location.source.issn_l, '^\s+|\s+$', '', 'g'), '') AS issn_l, (CASE WHEN regexp_matches(primary_location.source.display_name, '^\s*$') THEN NULL ELSE primary_location.source.display_name END) AS source_name,
       (CASE WHEN regexp_matches(primary_location.source.host_organization_name, '^\s*$') THEN NULL ELSE primary_location.source.host_organization_name END) AS publisher,
       (CASE WHEN regexp_matches(primary_location.source.type, '^\s*$') THEN NULL ELSE primary_location.source.type END) AS source_type, open_access.is_oa AS is_oa,
       (CASE WHEN regexp_matches(open_access.oa_status, '^\s*$') THEN NULL ELSE open_access.oa_status END) AS oa_status, cited_by_count, apc_list.value_usd AS apc_usd,
       (CASE WHEN regexp_matches(primary_topic.field.display_name, '^\s*$') THEN NULL ELSE primary_topic.field.display_name END) AS topic_field,
       coalesce(list_filter(list_transform(funders, lambda f: coalesce((CASE WHEN regexp_matches(f.display_name, '^\s*$') THEN NULL ELSE f.display_name END), (CASE WHEN regexp_matches(f.name, '^\s*$') THEN NULL ELSE f.name END))),
                            lambda n: n IS NOT NULL), []::VARCHAR[]) AS funder_names,
       coalesce(referenced_works, []::VARCHAR[]) AS referenced_works, timezone('UTC', retrieved_at) AS retrieved_at
FROM cw
