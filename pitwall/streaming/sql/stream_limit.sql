SELECT * FROM ${stream_publish} ORDER BY line_no LIMIT 51
