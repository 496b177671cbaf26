WITH upload_rows AS (
    SELECT *, regexp_extract(request_uri, '[?&]uploadId=([^& "]*)', 1) AS upload_id,
              regexp_extract(request_uri, '[?&]partNumber=([^& "]*)', 1) AS piece
    FROM requests
    WHERE key <> '' AND upload_id <> ''
),
pieces AS (
    SELECT key, upload_id, piece, coalesce(max(objectsize), 0) AS size, max(ts) AS ts
    FROM upload_rows
    WHERE operation = 'REST.PUT.PART' AND httpstatus = '200' AND ts IS NOT NULL AND piece <> ''
    GROUP BY key, upload_id, piece
),
closings AS (
    SELECT * FROM upload_rows
    WHERE operation IN ('REST.POST.UPLOAD', 'REST.DELETE.UPLOAD') AND httpstatus IN ('200', '204')
)
SELECT key, upload_id, count(*) AS piece_count, sum(size)::BIGINT AS total_bytes, max(ts) AS last_piece_ts,
       total_bytes / 2 ** 30 * 0.022 AS dollars
FROM pieces ANTI JOIN closings USING (key, upload_id)
GROUP BY key, upload_id
HAVING last_piece_ts < TIMESTAMP '2025-09-24'
