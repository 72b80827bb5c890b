WITH unknown AS (
    -- Edits are counted in bytes here, so each other character is first replaced by one that no town has.
    SELECT town, count(*) AS n_sales, regexp_replace(trim(upper(town), ' '), '[^[:ascii:]]', '?', 'g') AS tidied
    FROM typed_sales
    WHERE NOT is_known
    GROUP BY town
)
SELECT u.town, n_sales, t.town AS suggested_town, levenshtein(tidied, t.town)::INTEGER AS n_edits
FROM unknown u LEFT JOIN town_taxonomy t ON levenshtein(tidied, t.town) <= 2
QUALIFY row_number() OVER (PARTITION BY u.town ORDER BY n_edits, t.town) = 1
