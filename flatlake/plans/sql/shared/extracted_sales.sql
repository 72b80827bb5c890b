-- The sales of the counted pages, the landed documents and the snapshots, curated.
SELECT e.* EXCLUDE (record),
       record ->> 'month' AS month_text,
       CASE WHEN regexp_full_match(month_text, '\d{4}-\d\d') AND month_text >= '0001'
            THEN try_cast(month_text || '-01' AS DATE) END AS month,
       record ->> 'town' AS town,
       record ->> 'flat_type' AS flat_type,
       record ->> 'block' AS block,
       record ->> 'street_name' AS street_name,
       record ->> 'storey_range' AS storey_range,
       [coalesce(try_cast(x AS FLOAT), sign(x) * 'inf'::FLOAT)
        FOR x IN [try_cast(record ->> 'floor_area_sqm' AS DOUBLE)] IF isfinite(x)][1] AS floor_area_sqm,
       record ->> 'flat_model' AS flat_model,
       [try_cast(x AS INTEGER) FOR x IN [try_cast(record ->> 'lease_commence_date' AS DOUBLE)] IF x = floor(x)][1]
           AS lease_commence_date,
       record ->> 'remaining_lease' AS remaining_lease,
       [coalesce(try_cast(x AS FLOAT), sign(x) * 'inf'::FLOAT)
        FOR x IN [try_cast(record ->> 'resale_price' AS DOUBLE)] IF isfinite(x)][1] AS resale_price,
       record ->> '_id' AS source_id,
       record ->> 'estate_code' AS estate_code,
       coalesce(t.maturity, 'Uncategorized') AS maturity,
       coalesce(t.region, 'Uncategorized') AS region
FROM (
    SELECT 'pages' AS origin, dataset, page_id, record FROM page_records WHERE kind = 'resale' AND is_counted
    UNION ALL BY NAME
    SELECT 'documents' AS origin, dataset, path, landed_at, record FROM document_records WHERE kind = 'resale'
    UNION ALL BY NAME
    SELECT 'snapshots' AS origin, taken_on, to_json(s) AS record FROM snapshot_sales s
) e
LEFT JOIN town_taxonomy t ON t.town = (e.record ->> 'town')
