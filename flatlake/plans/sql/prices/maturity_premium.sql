SELECT date_trunc('quarter', month)::DATE AS quarter, flat_type,
       count(*) FILTER (maturity = 'Mature') AS n_mature, count(*) FILTER (maturity = 'Non-Mature') AS n_non_mature,
       median(psm) FILTER (maturity = 'Mature') AS mature_psm,
       median(psm) FILTER (maturity = 'Non-Mature') AS non_mature_psm,
       mature_psm / non_mature_psm AS premium_ratio
FROM sized_sales
WHERE is_known
GROUP BY quarter, flat_type
