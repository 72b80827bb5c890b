SELECT dataset, json_object('month', months)::VARCHAR AS request_filter FROM months_to_fetch
