-- Valid digests after trimming blanks and tabs and lower-casing, with their sets.
WITH n AS (
  SELECT lower(trim(digest, E' \t')) AS digest, set_name, added_at FROM known_digests
)
SELECT digest, list_sort(list_distinct(list(set_name))) AS set_names,
       CAST(count(*) AS BIGINT) AS entries, min(added_at) AS first_added
FROM n
WHERE regexp_full_match(digest, '[0-9a-f]{32}')
GROUP BY digest
