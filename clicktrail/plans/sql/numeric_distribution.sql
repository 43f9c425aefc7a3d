WITH {clean_log},
s AS (SELECT min(timeframe) AS lo, max(timeframe) AS hi, quantile_cont(timeframe, 0.25) AS q1,
        quantile_cont(timeframe, 0.5) AS median, quantile_cont(timeframe, 0.75) AS q3 FROM clean),
o AS (SELECT count(*) FILTER (WHERE timeframe < q1 - 1.5 * (q3 - q1) OR timeframe > q3 + 1.5 * (q3 - q1)) AS outliers
      FROM clean, s),
bins AS (SELECT unnest(range(1, 21)) AS bin),
binned AS (SELECT least(20, CAST(floor((timeframe - lo) / ((hi - lo) / 20.0)) AS BIGINT) + 1) AS bin
           FROM clean, s WHERE hi > lo),
counts AS (SELECT bin, count(*) AS rows FROM binned GROUP BY bin)
SELECT CAST(bins.bin AS INTEGER) AS bin, s.lo + (bins.bin - 1) * (s.hi - s.lo) / 20.0 AS lower,
  s.lo + bins.bin * (s.hi - s.lo) / 20.0 AS upper, coalesce(counts.rows, 0) AS rows, s.q1, s.median, s.q3, o.outliers
FROM bins CROSS JOIN s CROSS JOIN o LEFT JOIN counts USING (bin)
