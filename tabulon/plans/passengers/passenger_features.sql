-- Title, deck and family features of every passenger.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
)
SELECT passenger_id, CASE WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN
            ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
          THEN 'Rare'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN ('Mlle', 'Ms') THEN 'Miss'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') = 'Mme' THEN 'Mrs'
          ELSE nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') END AS title,
       coalesce(substr(cabin, 1, 1), 'U') AS deck,
       CAST(sib_sp + parch + 1 AS INTEGER) AS family_size,
       CAST(CASE WHEN sib_sp + parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_alone,
       fare / (sib_sp + parch + 1) AS fare_per_person
FROM all_p
