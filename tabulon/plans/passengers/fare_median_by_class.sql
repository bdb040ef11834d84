-- Passengers, known fares and exact median fare per class.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
)
SELECT pclass, count(*) AS passengers, count(fare) AS fares_known,
       quantile_cont(fare, 0.5) AS median_fare
FROM all_p GROUP BY pclass
