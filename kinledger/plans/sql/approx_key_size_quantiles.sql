-- uses: hits
SELECT rule_name, count(*) AS records, quantile_disc(fanout, 0.5) AS p50,
       quantile_disc(fanout, 0.9) AS p90, quantile_disc(fanout, 0.99) AS p99,
       max(fanout) AS max_fanout
FROM (SELECT rule_name, count(DISTINCT entityid) AS fanout FROM hits GROUP BY rule_name, batch, id)
GROUP BY rule_name
