-- Each study return in its ticker's group and in the pooled one, with the group's statistics.
SELECT *, count(*) OVER w AS n, min(x) OVER w AS lo, max(x) OVER w AS hi, avg(x) OVER w AS mean,
       stddev_samp(x) OVER w AS std
FROM (SELECT false AS pooled, ticker, log_return AS x FROM study_returns
      UNION ALL SELECT true, '*', log_return FROM study_returns)
WINDOW w AS (PARTITION BY pooled, ticker)
