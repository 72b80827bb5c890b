SELECT month, town, flat_model, flat_type, count(*) AS n_rows,
       (1 - count(*) + sum(count(*)) OVER (
           PARTITION BY month ORDER BY town NULLS FIRST, flat_model NULLS FIRST, flat_type NULLS FIRST
       ))::BIGINT AS first_position
FROM typed_sales
GROUP BY month, town, flat_model, flat_type
