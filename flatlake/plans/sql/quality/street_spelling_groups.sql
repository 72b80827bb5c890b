WITH RECURSIVE spellings AS (
    SELECT town, street_name, count(*) AS n_sales
    FROM resale_raw
    WHERE town IS NOT NULL AND street_name IS NOT NULL
    GROUP BY ALL
), addresses AS (
    SELECT DISTINCT town, street_name, block, trim(upper(street_name), ' ') AS name FROM resale_raw
), links AS (
    -- Names are one edit apart if their common start and end leave at most one character of the longer.
    SELECT DISTINCT a.town, a.street_name, b.street_name AS linked
    FROM addresses a JOIN addresses b USING (town, block)
    WHERE a.street_name <> b.street_name AND abs(length(a.name) - length(b.name)) <= 1
      AND len([i FOR i IN range(1, least(length(a.name), length(b.name)) + 1) IF left(a.name, i) = left(b.name, i)])
        + len([i FOR i IN range(1, least(length(a.name), length(b.name)) + 1) IF right(a.name, i) = right(b.name, i)])
        >= greatest(length(a.name), length(b.name)) - 1
), reached AS (
    SELECT town, street_name, street_name AS member FROM spellings
    UNION
    SELECT r.town, r.street_name, linked FROM reached r JOIN links l ON l.town = r.town AND l.street_name = r.member
)
SELECT s.town, s.street_name, s.n_sales, count(*) AS group_size,
       first(member ORDER BY m.n_sales DESC, member) AS canonical_name
FROM spellings s
JOIN reached r ON r.town = s.town AND r.street_name = s.street_name
JOIN spellings m ON m.town = s.town AND m.street_name = member
GROUP BY ALL
