-- A relation stored after a relation fresh was merged in. The including statement defines both.
FROM stored ANTI JOIN fresh USING (symbol, date)
UNION ALL
FROM fresh
