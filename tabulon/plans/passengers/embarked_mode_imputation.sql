-- Missing ports filled with the most common port.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
c AS (SELECT embarked, count(*) AS n FROM all_p WHERE embarked IS NOT NULL GROUP BY embarked),
m AS (SELECT embarked AS fill FROM c ORDER BY n DESC, embarked LIMIT 1)
SELECT passenger_id, coalesce(embarked, (SELECT fill FROM m)) AS embarked,
       embarked IS NULL AND (SELECT fill FROM m) IS NOT NULL AS embarked_imputed
FROM all_p
