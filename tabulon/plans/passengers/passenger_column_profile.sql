-- Position, name, Spark type name, non-null count and row count of every combined column.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
)
SELECT * FROM (
  SELECT 1 AS position, 'passenger_id' AS column_name, 'bigint' AS data_type,
         count(passenger_id) AS non_null, count(*) AS rows FROM all_p
  UNION ALL SELECT 2, 'survived', 'int', count(survived), count(*) FROM all_p
  UNION ALL SELECT 3, 'pclass', 'int', count(pclass), count(*) FROM all_p
  UNION ALL SELECT 4, 'name', 'string', count(name), count(*) FROM all_p
  UNION ALL SELECT 5, 'sex', 'string', count(sex), count(*) FROM all_p
  UNION ALL SELECT 6, 'age', 'double', count(age), count(*) FROM all_p
  UNION ALL SELECT 7, 'sib_sp', 'int', count(sib_sp), count(*) FROM all_p
  UNION ALL SELECT 8, 'parch', 'int', count(parch), count(*) FROM all_p
  UNION ALL SELECT 9, 'ticket', 'string', count(ticket), count(*) FROM all_p
  UNION ALL SELECT 10, 'fare', 'double', count(fare), count(*) FROM all_p
  UNION ALL SELECT 11, 'cabin', 'string', count(cabin), count(*) FROM all_p
  UNION ALL SELECT 12, 'embarked', 'string', count(embarked), count(*) FROM all_p
) ORDER BY position
