-- uses: spelled_names
WITH RECURSIVE links AS (
    SELECT a.name, b.name AS neighbour
    FROM (SELECT *, length(name) + unnest([-1, 0, 1]) AS wanted_length FROM spelled_names) a
    JOIN spelled_names b ON length(b.name) = wanted_length
    WHERE least(length(a.name), length(b.name)) >= 5 AND levenshtein(a.spelling, b.spelling) = 1
),
reachable AS (
    SELECT name, name AS member FROM spelled_names
    UNION
    SELECT reachable.name, neighbour FROM reachable JOIN links ON links.name = member
)
SELECT
    own.name, own.n_rows,
    first(other.name ORDER BY other.n_rows DESC, other.name) AS canonical_name,
    count(*) AS cluster_size
FROM reachable
JOIN spelled_names own ON own.name = reachable.name
JOIN spelled_names other ON other.name = member
GROUP BY own.name, own.n_rows
