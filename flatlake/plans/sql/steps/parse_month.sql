SELECT record_id, month FROM typed_sales
