-- Conglomerates ranked by revenue within each period.
WITH totals AS (
    SELECT period, upper(nullif(trim(conglomerado, ' '), '')) AS conglomerate, count(*) AS members,
        sum(own_revenue)::DECIMAL(30, 2) AS revenue, sum(own_income)::DECIMAL(30, 2) AS net_income,
        sum(sum(own_revenue)) OVER (PARTITION BY period) AS market
    FROM {{ statement_totals }}
    GROUP BY period, conglomerate
)
SELECT * EXCLUDE (market), rank() OVER (PARTITION BY period ORDER BY revenue DESC) AS revenue_rank,
    revenue::DOUBLE / nullif(market, 0)::DOUBLE AS market_share
FROM totals
WHERE conglomerate IS NOT NULL
