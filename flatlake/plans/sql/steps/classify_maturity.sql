SELECT record_id, town, maturity FROM typed_sales
