-- Missing values per combined column, with the total.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
m AS (
  SELECT count(*) - count(passenger_id) AS a, count(*) - count(survived) AS b,
         count(*) - count(pclass) AS c, count(*) - count(name) AS d, count(*) - count(sex) AS e,
         count(*) - count(age) AS f, count(*) - count(sib_sp) AS g, count(*) - count(parch) AS h,
         count(*) - count(ticket) AS i, count(*) - count(fare) AS j, count(*) - count(cabin) AS k,
         count(*) - count(embarked) AS l
  FROM all_p
)
SELECT 'passenger_id' AS column_name, a AS missing FROM m
UNION ALL SELECT 'survived', b FROM m UNION ALL SELECT 'pclass', c FROM m
UNION ALL SELECT 'name', d FROM m UNION ALL SELECT 'sex', e FROM m
UNION ALL SELECT 'age', f FROM m UNION ALL SELECT 'sib_sp', g FROM m
UNION ALL SELECT 'parch', h FROM m UNION ALL SELECT 'ticket', i FROM m
UNION ALL SELECT 'fare', j FROM m UNION ALL SELECT 'cabin', k FROM m
UNION ALL SELECT 'embarked', l FROM m
UNION ALL SELECT '*total*', a + b + c + d + e + f + g + h + i + j + k + l FROM m
