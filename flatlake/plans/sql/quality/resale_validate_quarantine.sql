SELECT record_id, rule
FROM (
    SELECT record_id, unnest([
        if(month IS NOT NULL, NULL, 'bad_month'),
        if(is_known, NULL, 'unknown_town'),
        if(regexp_full_match(storey_range, '\d\d TO \d\d') AND storey_range[:2] <= storey_range[7:], NULL,
            'bad_storey'),
        if(isfinite(floor_area_sqm) AND floor_area_sqm > 0, NULL, 'bad_area'),
        if(isfinite(resale_price) AND resale_price > 0, NULL, 'bad_price'),
        if(lease_commence_date BETWEEN 1900 AND coalesce(year(month), 2100), NULL, 'bad_lease_year')
    ]) AS rule
    FROM typed_sales
)
WHERE rule IS NOT NULL
