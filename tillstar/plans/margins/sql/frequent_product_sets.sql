WITH contents AS (SELECT DISTINCT order_id, product_key FROM fact_sales WHERE order_id IS NOT NULL),
singles AS (
    SELECT *, count(*) OVER (PARTITION BY product_key)
              / (SELECT count(DISTINCT order_id) FROM contents) AS share
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_key) >= 10
),
twos AS (
    SELECT order_id, [a.product_key, b.product_key] AS members, a.share * b.share AS chance
    FROM singles a JOIN singles b USING (order_id)
    WHERE a.product_key < b.product_key
    QUALIFY count(*) OVER (PARTITION BY a.product_key, b.product_key) >= 10
),
threes AS (
    SELECT order_id, list_append(a.members, product_key) AS members, a.chance * share AS chance
    FROM twos a JOIN singles USING (order_id)
    WHERE a.members[2] < product_key
    QUALIFY count(*) OVER (PARTITION BY a.members, product_key) >= 10
),
fours AS (
    SELECT order_id, list_append(a.members, product_key) AS members, a.chance * share AS chance
    FROM threes a JOIN singles USING (order_id)
    WHERE a.members[3] < product_key
    QUALIFY count(*) OVER (PARTITION BY a.members, product_key) >= 10
)
SELECT members[1] AS product_1, members[2] AS product_2,
       members[3] AS product_3, members[4] AS product_4,
       len(members) AS set_size, count(*) AS support,
       count(*) / (SELECT count(DISTINCT order_id) FROM contents) / min(chance) AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
