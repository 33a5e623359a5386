-- Offsets that have rows but none with content; the status comes from the latest
-- received row of the offset (ties: the smaller error).
SELECT image_id, block_offset AS byte_offset, 'error' AS artifact_class,
       'read_error: ' || arg_min(read_error, (-epoch_us(received_at), read_error)) AS status
FROM image_blocks
GROUP BY image_id, block_offset
HAVING count(content) = 0
