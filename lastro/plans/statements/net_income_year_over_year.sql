-- Net income against a year before, and the run of losses that ends with each period.
WITH incomes AS (
    SELECT root, period, lucro_liquido_soma_g_h_i AS net_income,
        list(period) FILTER (lucro_liquido_soma_g_h_i < 0) OVER (PARTITION BY root) AS losses
    FROM {{ clean_statements }}
)
SELECT now.root, now.period, now.net_income, earlier.net_income AS prior_net_income,
    (now.net_income - earlier.net_income)::DOUBLE / nullif(abs(earlier.net_income), 0)::DOUBLE AS growth,
    coalesce(list_min([
        back FOR back IN range(len(now.losses) + 1)
        IF NOT list_contains(now.losses, (now.period - to_months(3 * back::INT))::DATE)
    ]), 0)::INT AS loss_streak
FROM incomes AS now
LEFT JOIN incomes AS earlier ON earlier.root = now.root AND earlier.period = now.period - INTERVAL 12 MONTH
