"""DuckDB SQL reference queries for the ``documents`` plans."""

from stowline.plans.common_sql import WHITESPACE_PATTERN, VIEWS

RECEIPT_FIELDS = f"{VIEWS} SELECT * FROM fields"

NAME_RESOLUTIONS = f"""{VIEWS}
SELECT product_name, count(DISTINCT path) AS document_count,
       count(DISTINCT p.product_id) AS match_count,
       CASE match_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
           AS outcome,
       CASE WHEN match_count = 1 THEN min(p.product_id) END AS product_id
FROM fields LEFT JOIN products p ON name = product_name
WHERE product_name IS NOT NULL
GROUP BY product_name
"""

REJECTED_TEXTS = f"""{VIEWS}
SELECT path, product_name AS name_read, CASE
    WHEN text IS NULL THEN 'unreadable'
    WHEN NOT complete THEN 'incomplete'
    WHEN count(product_id) = 0 THEN 'unknown_product'
    WHEN count(product_id) > 1 THEN 'ambiguous_product'
    WHEN min(product_id) = 0 THEN 'invalid_product_id'
    ELSE 'invalid_date' END AS status
FROM receipt_texts JOIN fields USING (path) LEFT JOIN products ON name = product_name
WHERE path NOT IN (SELECT path FROM accepted_documents)
GROUP BY path, product_name, text, complete
"""

DUPLICATE_FILES = """
SELECT path, first_value(path) OVER earliest AS original_path,
       count(*) OVER (PARTITION BY content) - 1 AS copy_count,
       (epoch_us(modified_at) - epoch_us(first_value(modified_at) OVER earliest)) // 1000000
           AS seconds_later
FROM receipt_files
WHERE path LIKE '%.pdf' AND path NOT LIKE '%/%' AND octet_length(content) > 0
WINDOW earliest AS (PARTITION BY content ORDER BY modified_at, path)
QUALIFY path <> original_path
"""

EXTRACTION_ERRORS = rf"""
WITH found AS (
    SELECT path,
           regexp_extract_all(text, 'Producto:{WHITESPACE_PATTERN}*[^\n]+') AS names,
           regexp_extract_all(text, 'Cantidad:{WHITESPACE_PATTERN}*([0-9]+)', 1) AS numbers,
           regexp_extract(text, '(?s)Cantidad:{WHITESPACE_PATTERN}*[0-9]+(.*)', 1) AS after_number
    FROM receipt_texts
)
SELECT path, issue, numbers[1] AS digits_read
FROM found, unnest([
    CASE WHEN regexp_matches(after_number, '^[.,][0-9]') THEN 'cut_number' END,
    CASE WHEN len(numbers) > 1 THEN 'several_quantities' END,
    CASE WHEN len(names) > 1 THEN 'several_products' END,
    CASE WHEN contains(names[1], chr(10)) THEN 'name_from_next_line' END
]) AS issues(issue)
WHERE issue IS NOT NULL
"""

CLOSEST_NAMES = f"""{VIEWS},
unmatched AS (
    SELECT product_name, count(*) AS document_count
    FROM fields ANTI JOIN products ON name = product_name
    WHERE product_name IS NOT NULL GROUP BY product_name
),
near AS (
    SELECT product_name, product_id, levenshtein(
               translate(lower(name), wide, stand_ins),
               translate(lower(product_name), wide, stand_ins)
           )::INT AS edit_distance
    FROM unmatched
    JOIN products ON abs(length(lower(name)) - length(lower(product_name))) <= 2,
    -- levenshtein() counts bytes, so each wide letter is swapped for a control character first.
    LATERAL (
        SELECT array_to_string(list_distinct(
                   regexp_extract_all(lower(name || product_name), '[^[:ascii:]]')), '') AS wide,
               array_to_string([chr(code::INT) FOR code IN range(14, 32)], '') AS stand_ins
    )
)
SELECT product_name, document_count, product_id AS suggested_product_id, edit_distance
FROM unmatched LEFT JOIN (SELECT * FROM near WHERE edit_distance <= 2) USING (product_name)
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY edit_distance, product_id) = 1
"""

DOCUMENTED_DELIVERIES = f"""{VIEWS}
SELECT product_id, quantity, received_on, count(DISTINCT path) AS document_count,
       min(path) AS first_path, count(DISTINCT receipt_id) AS receipt_count,
       greatest(document_count - receipt_count, 0) AS unbooked
FROM accepted_documents LEFT JOIN receipts USING (product_id, quantity, received_on)
GROUP BY product_id, quantity, received_on
"""
