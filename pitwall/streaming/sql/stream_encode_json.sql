SELECT line_no, message FROM ${stream_publish_laps}
