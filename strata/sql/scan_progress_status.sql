-- Per run and image: chunks done (any 'done' row), chunks in flight, failed rows,
-- bytes of done chunks counted once, and the last log time.
WITH chunks AS (
  SELECT run_id, image_id, chunk_start,
         bool_or(state = 'done') AS done,
         max(chunk_length) AS chunk_length,
         count(*) FILTER (WHERE state = 'failed') AS failures,
         max(logged_at) AS last_logged
  FROM scan_progress
  GROUP BY run_id, image_id, chunk_start
)
SELECT run_id, image_id,
       CAST(count(*) FILTER (WHERE done) AS BIGINT) AS chunks_done,
       CAST(count(*) FILTER (WHERE NOT done) AS BIGINT) AS chunks_in_flight,
       CAST(sum(failures) AS BIGINT) AS failures,
       CAST(coalesce(sum(chunk_length) FILTER (WHERE done), 0) AS BIGINT) AS bytes_done,
       max(last_logged) AS last_logged
FROM chunks
GROUP BY run_id, image_id
