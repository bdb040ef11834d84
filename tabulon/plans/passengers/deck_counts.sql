-- Passengers per deck letter, U for unknown cabins.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
)
SELECT coalesce(substr(cabin, 1, 1), 'U') AS deck, count(*) AS passengers FROM all_p GROUP BY 1
