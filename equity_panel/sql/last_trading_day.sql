SELECT d.day,
       (SELECT max(o.day) FROM market_days o
        WHERE o.is_open AND o.day BETWEEN d.day - 7 AND d.day) AS nearest_open
FROM market_days d
