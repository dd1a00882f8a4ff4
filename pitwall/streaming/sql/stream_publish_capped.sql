SELECT * FROM ${feed_fields} ORDER BY line_no LIMIT 51
