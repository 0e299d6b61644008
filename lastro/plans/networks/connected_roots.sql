-- Each root of `holdings` with the least root and the number of roots that shared tokens connect it to.
WITH RECURSIVE held AS (SELECT DISTINCT root, token FROM holdings),
links AS (SELECT DISTINCT one.root, other.root AS neighbour FROM held AS one JOIN held AS other USING (token)),
reach (root, reached) AS (
    SELECT DISTINCT root, root FROM held
    UNION
    SELECT reach.root, neighbour FROM reach JOIN links ON links.root = reached
)
SELECT root, min(reached) AS least_root, count(*) AS roots FROM reach GROUP BY root
