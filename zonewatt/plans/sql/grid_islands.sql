WITH RECURSIVE links AS (
    SELECT zone, neighbour FROM border_entries WHERE mw > 0 AND zone <> neighbour
    UNION
    SELECT neighbour, zone FROM border_entries WHERE mw > 0 AND zone <> neighbour
), reachable AS (
    SELECT zone, zone AS other FROM (SELECT zone FROM valid_messages UNION SELECT zone FROM links)
    UNION
    SELECT reachable.zone, links.neighbour FROM reachable JOIN links ON links.zone = reachable.other
)
SELECT zone, min(other) AS island, count(*) AS island_size,
       (SELECT count(*) FROM links WHERE links.zone = reachable.zone) AS n_neighbours
FROM reachable GROUP BY zone
