WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1)
SELECT rank, title, year, is_oa, citations, url FROM (
    SELECT (row_number() OVER (ORDER BY cited_by_count DESC, id))::INTEGER AS rank, (CASE WHEN (display_name IS NULL OR regexp_matches(display_name, '^\s*$')) THEN 'Untitled' ELSE display_name END) AS title,
           publication_year AS year, coalesce(open_access.is_oa, false) AS is_oa, cited_by_count AS citations,
           replace(id, 'https://ids.example.org/', 'https://explore.example.org/works/') AS url
    FROM cw WHERE cited_by_count IS NOT NULL
) WHERE rank <= 20
