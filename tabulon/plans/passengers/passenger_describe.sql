-- Count, mean, sample std, min, quartiles and max of the numeric combined columns.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
long AS (
  SELECT 'survived' AS column_name, CAST(survived AS DOUBLE) AS value FROM all_p
  UNION ALL SELECT 'pclass', CAST(pclass AS DOUBLE) FROM all_p
  UNION ALL SELECT 'age', age FROM all_p
  UNION ALL SELECT 'sib_sp', CAST(sib_sp AS DOUBLE) FROM all_p
  UNION ALL SELECT 'parch', CAST(parch AS DOUBLE) FROM all_p
  UNION ALL SELECT 'fare', fare FROM all_p
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
