messages AS (SELECT file_id, line_no, file_time AS record_time, encode(line_text) AS msg_value FROM dump_lines),
{{events}}
