SELECT record_id, psm, median_psm, median(abs(psm - median_psm)) OVER peers AS mad,
       if(psm > median_psm, 'high', 'low') AS direction
FROM (SELECT *, median(psm) OVER (PARTITION BY town, flat_type, sale_year) AS median_psm FROM sized_sales)
WINDOW peers AS (PARTITION BY town, flat_type, sale_year)
QUALIFY count(*) OVER peers >= 10 AND mad > 0 AND abs(psm - median_psm) > 6 * mad
