SELECT path,
       record ->> '_id' AS _id, record ->> 'month' AS month, record ->> 'town' AS town,
       record ->> 'flat_type' AS flat_type, record ->> 'block' AS block, record ->> 'street_name' AS street_name,
       record ->> 'storey_range' AS storey_range, try_cast(record ->> 'floor_area_sqm' AS DOUBLE) AS floor_area_sqm,
       record ->> 'flat_model' AS flat_model,
       try_cast(record ->> 'lease_commence_date' AS DOUBLE) AS lease_commence_date,
       record ->> 'remaining_lease' AS remaining_lease, try_cast(record ->> 'resale_price' AS DOUBLE) AS resale_price,
       record ->> 'end_of_day' AS end_of_day, try_cast(record ->> 'sora' AS DOUBLE) AS sora,
       try_cast(record ->> 'sora_index' AS DOUBLE) AS sora_index,
       try_cast(record ->> 'comp_1m_sora' AS DOUBLE) AS comp_1m_sora,
       try_cast(record ->> 'comp_3m_sora' AS DOUBLE) AS comp_3m_sora,
       try_cast(record ->> 'comp_6m_sora' AS DOUBLE) AS comp_6m_sora,
       record ->> 'interbank_overnight' AS interbank_overnight, record ->> 'interbank_1w' AS interbank_1w,
       record ->> 'interbank_1m' AS interbank_1m, record ->> 'interbank_2m' AS interbank_2m,
       record ->> 'interbank_3m' AS interbank_3m, record ->> 'interbank_6m' AS interbank_6m,
       record ->> 'interbank_12m' AS interbank_12m,
       record ->> 'standing_facility_deposit' AS standing_facility_deposit,
       record ->> 'standing_facility_borrow' AS standing_facility_borrow,
       record ->> 'on_rmb_facility_rate' AS on_rmb_facility_rate,
       record ->> 'commercial_bills_3m' AS commercial_bills_3m, record ->> 'usd_sibor_3m' AS usd_sibor_3m,
       record ->> 'sgs_repo_overnight_rate' AS sgs_repo_overnight_rate, record ->> 'sor_average' AS sor_average,
       record ->> 'aggregate_volume' AS aggregate_volume, record ->> 'highest_transaction' AS highest_transaction,
       record ->> 'lowest_transaction' AS lowest_transaction, record ->> 'calculation_method' AS calculation_method,
       record ->> 'preliminary' AS preliminary, record ->> 'published_date' AS published_date,
       record ->> 'timestamp' AS "timestamp"
FROM document_records
