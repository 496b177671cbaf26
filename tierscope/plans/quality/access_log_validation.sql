SELECT file_name, count(*) AS line_count,
       count(*) FILTER (NOT fits) AS malformed_lines,
       count(*) FILTER (fits AND ts IS NULL) AS bad_time_lines,
       count(ts) AS good_lines,
       count(ts) FILTER (len(fields) < 24) AS old_format_lines,
       count(ts) FILTER (fields[3] NOT LIKE '%+0000') AS offset_lines,
       min(line_no) FILTER (ts IS NULL) AS first_bad_line
FROM log_line_fields
GROUP BY file_name
