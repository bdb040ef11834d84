-- Passengers per collapsed title and their share among passengers with a title.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
t AS (SELECT CASE WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN
            ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
          THEN 'Rare'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN ('Mlle', 'Ms') THEN 'Miss'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') = 'Mme' THEN 'Mrs'
          ELSE nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') END AS title FROM all_p)
SELECT title, count(*) AS passengers, count(*) / sum(count(*)) OVER () AS share
FROM t WHERE title IS NOT NULL GROUP BY title
