-- Box-plot figures of fare per person by class and outcome, fare filled by class median.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
med AS (SELECT pclass, quantile_cont(fare, 0.5) AS m FROM all_p WHERE fare IS NOT NULL GROUP BY pclass),
v AS (
  SELECT t.pclass, t.survived, coalesce(t.fare, med.m) / (t.sib_sp + t.parch + 1) AS value
  FROM passenger_train t LEFT JOIN med USING (pclass)
),
vv AS (SELECT * FROM v WHERE value IS NOT NULL),
q AS (
  SELECT pclass, survived, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM vv GROUP BY pclass, survived
)
SELECT q.pclass, q.survived, q.n, q.q1, q.median, q.q3,
       min(value) FILTER (WHERE value >= q1 - 1.5::DOUBLE * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5::DOUBLE * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5::DOUBLE * (q3 - q1)
                          OR value > q3 + 1.5::DOUBLE * (q3 - q1)) AS outliers
FROM vv JOIN q USING (pclass, survived)
GROUP BY q.pclass, q.survived, q.n, q.q1, q.median, q.q3
