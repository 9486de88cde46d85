-- uses: feed staging model
positive AS (SELECT payment_amount AS x FROM payment WHERE payment_amount > 0),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM positive),
binned AS (
    SELECT CASE WHEN b.hi > b.lo
                THEN least(greatest(CAST(floor(ln(p.x / b.lo) / ln(b.hi / b.lo) * 49) AS INTEGER) + 1, 1), 49)
                ELSE 1 END AS bin
    FROM positive p, bounds b
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(s.i AS INTEGER) AS bin,
       CASE WHEN b.hi > b.lo THEN b.lo * pow(b.hi / b.lo, (s.i - 1) / 49.0) ELSE b.lo END AS lower,
       CASE WHEN b.hi > b.lo THEN b.lo * pow(b.hi / b.lo, s.i / 49.0) ELSE b.lo END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS payment_count
FROM range(1, 50) s(i) CROSS JOIN bounds b LEFT JOIN counts c ON c.bin = s.i
WHERE b.lo IS NOT NULL
