-- Valid passengers of both lists with the labelled flag; invalid rows are left out.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked,
         true AS labelled
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked, false
  FROM passenger_test
),
repeated AS (SELECT passenger_id FROM all_p GROUP BY passenger_id HAVING count(*) > 1)
SELECT * FROM all_p
WHERE coalesce(pclass IN (1, 2, 3), false)
  AND coalesce(sex IN ('male', 'female'), false)
  AND NOT coalesce(age < 0 OR isnan(age), false)
  AND NOT coalesce(fare < 0 OR isnan(fare), false)
  AND NOT coalesce(sib_sp < 0, false)
  AND NOT coalesce(parch < 0, false)
  AND NOT (labelled AND NOT coalesce(survived IN (0, 1), false))
  AND passenger_id NOT IN (SELECT passenger_id FROM repeated)
