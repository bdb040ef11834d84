-- Missing fares filled with the exact median fare of the passenger's class.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
med AS (SELECT pclass, quantile_cont(fare, 0.5) AS m FROM all_p WHERE fare IS NOT NULL GROUP BY pclass)
SELECT passenger_id, coalesce(fare, med.m) AS fare, fare IS NULL AND med.m IS NOT NULL AS fare_imputed
FROM all_p LEFT JOIN med USING (pclass)
