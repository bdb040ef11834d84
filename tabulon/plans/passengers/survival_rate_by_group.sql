-- Survival rate of labelled passengers by class, sex and collapsed title.
SELECT pclass, sex, title, count(*) AS passengers,
       count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate
FROM (SELECT pclass, sex, survived, CASE WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN
            ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
          THEN 'Rare'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') IN ('Mlle', 'Ms') THEN 'Miss'
          WHEN nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') = 'Mme' THEN 'Mrs'
          ELSE nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') END AS title FROM passenger_train)
GROUP BY pclass, sex, title
