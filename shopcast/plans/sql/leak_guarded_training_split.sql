-- Targets before 2023 under role train, and those of 2022 again under role validation.
SELECT sale_date, 'train' AS role, revenue, cogs FROM daily_totals WHERE sale_date < DATE '2023-01-01'
UNION ALL
SELECT sale_date, 'validation' AS role, revenue, cogs FROM daily_totals
WHERE sale_date >= DATE '2022-01-01' AND sale_date < DATE '2023-01-01'
