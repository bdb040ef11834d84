-- The most common port (smallest among ties) and how many passengers carry it.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
c AS (SELECT embarked, count(*) AS n FROM all_p WHERE embarked IS NOT NULL GROUP BY embarked)
SELECT (SELECT embarked FROM c ORDER BY n DESC, embarked LIMIT 1) AS embarked,
       coalesce((SELECT max(n) FROM c), 0) AS passengers
