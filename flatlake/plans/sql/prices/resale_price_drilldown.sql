SELECT town, flat_model, flat_type,
       count(*) AS n_sales, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM curated_sales
WHERE month BETWEEN DATE '2022-03-01' AND DATE '2023-02-01'
  AND region IN ('North', 'East') AND flat_type IN ('4 ROOM', '5 ROOM')
GROUP BY ALL
