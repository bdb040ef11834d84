-- Indicator per sex and title level, the first level by code point dropped, in long form.
WITH all_p AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked
  FROM passenger_train
  UNION ALL
  SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sib_sp, parch, ticket, fare,
         cabin, embarked
  FROM passenger_test
),
p AS (SELECT passenger_id, sex, CASE WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN
            ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
          THEN 'Rare'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN ('Mlle', 'Ms') THEN 'Miss'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') = 'Mme' THEN 'Mrs'
          ELSE nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') END AS title FROM all_p),
sl AS (SELECT DISTINCT sex AS lev FROM p WHERE sex IS NOT NULL),
tl AS (SELECT DISTINCT title AS lev FROM p WHERE title IS NOT NULL)
SELECT passenger_id, 'sex_' || lev AS column_name,
       CAST(coalesce(sex = lev, false) AS INTEGER) AS value
FROM p, (SELECT lev FROM sl WHERE lev > (SELECT min(lev) FROM sl))
UNION ALL
SELECT passenger_id, 'title_' || lev, CAST(coalesce(title = lev, false) AS INTEGER)
FROM p, (SELECT lev FROM tl WHERE lev > (SELECT min(lev) FROM tl))
