SELECT record_id, town, region FROM typed_sales
