SELECT delivery_id, record_index, status, message FROM ${decoded_records}
