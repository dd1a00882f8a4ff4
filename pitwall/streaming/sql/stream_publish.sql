SELECT line_no, partition_key, message FROM ${stream_publish_laps}
