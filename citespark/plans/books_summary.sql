WITH cw AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) = 1),
excl AS (SELECT DISTINCT nullif(regexp_replace(source_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') AS venue FROM excluded_book_sources WHERE nullif(regexp_replace(source_name, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '') IS NOT NULL),
classed AS (
    SELECT cw.*, CASE WHEN type IN ('article', 'review', 'book-chapter') THEN 'Article'
                      WHEN type = 'book' AND NOT coalesce(nullif(regexp_replace(primary_location.source.display_name, '^\s+|\s+$', '', 'g'), '') IN (SELECT venue FROM excl), false) THEN 'Book'
                      ELSE 'Other' END AS work_class
    FROM cw
),
a AS (SELECT count(*)::BIGINT AS books, (count(*) FILTER (WHERE open_access.is_oa))::BIGINT AS oa_books
      FROM classed WHERE work_class = 'Book')
SELECT books, oa_books, coalesce((CASE WHEN (books) = 0 THEN NULL ELSE (((oa_books) * 2000 + (books)) // (2 * (books))) / 10.0 END), 0.0) AS oa_pct FROM a
