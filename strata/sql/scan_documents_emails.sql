-- Split the UTF-8 text on '@'; for each boundary the local part is the longest
-- run of local-part bytes (at most 64) ending the piece before it, and the
-- domain must start the piece after it. Offsets count bytes.
WITH d AS (
  SELECT doc_id, string_split(text, '@') AS p FROM documents WHERE text IS NOT NULL
), b AS (
  SELECT doc_id, p, i FROM d, range(1, len(p)) AS r(i)
), m AS (
  SELECT doc_id,
         regexp_extract(right(p[i], 64), '[A-Za-z0-9._%+-]+$') AS local,
         regexp_extract(p[i + 1], '^(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}') AS domain,
         strlen(array_to_string(p[1:i], '@')) AS at_pos
  FROM b
)
SELECT doc_id, CAST(at_pos - strlen(local) AS BIGINT) AS byte_offset, local || '@' || domain AS artifact
FROM m
WHERE local <> '' AND domain <> ''
