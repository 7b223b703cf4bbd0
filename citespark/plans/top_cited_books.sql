WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
excl AS (SELECT DISTINCT nullif(regexp_replace(source_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS venue FROM excluded_book_sources WHERE nullif(regexp_replace(source_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') IS NOT NULL),
classed AS (
    SELECT cw.*, CASE WHEN type IN ('article', 'review', 'book-chapter') THEN 'Article'
                      WHEN type = 'book' AND NOT coalesce(nullif(regexp_replace(primary_location.source.display_name, '^\s+|\s+$', '', 'g'), '') IN (SELECT venue FROM excl), false) THEN 'Book'
                      ELSE 'Other' END AS work_class
    FROM cw
)
SELECT rank, title, year, is_oa, citations, series FROM (
    SELECT (row_number() OVER (ORDER BY cited_by_count DESC, id))::INTEGER AS rank, (CASE WHEN (display_name IS NULL OR regexp_matches(display_name, '^\s*$')) THEN 'Untitled' ELSE display_name END) AS title,
           publication_year AS year, coalesce(open_access.is_oa, false) AS is_oa, cited_by_count AS citations,
           nullif(regexp_replace(primary_location.source.display_name, '^\s+|\s+$', '', 'g'), '') AS series
    FROM classed WHERE work_class = 'Book' AND cited_by_count IS NOT NULL
) WHERE rank <= 20
