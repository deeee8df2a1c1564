"""Reference SQL fragments over the raw tables (DuckDB dialect).

Tests compare each job with a reference query built from these fragments;
they restate the row rules of the feeds in plain SQL.
"""

CURRENT_SALES = """
current_sales AS (
  SELECT * FROM house_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1
)"""

VALID_SALES = CURRENT_SALES + """,
valid_sales AS (
  SELECT * FROM current_sales
  WHERE house_id IS NOT NULL AND sale_date IS NOT NULL AND price IS NOT NULL
    AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan')) AND price > 0
)"""

CURRENT_HOUSES = """
current_houses AS (
  SELECT * FROM houses
  QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY updated_at DESC) = 1
)"""

AGE_BAND = """CASE WHEN house_age IS NULL OR house_age < 0 THEN 'Unknown'
     WHEN (CAST(house_age AS VARCHAR) IN ('nan', '-nan')) OR house_age >= 40 THEN '40+'
     WHEN house_age >= 20 THEN '20-40' WHEN house_age >= 5 THEN '5-20' ELSE '0-5' END"""

LOCATION = """CASE WHEN latitude BETWEEN 37 AND 38 AND NOT (CAST(latitude AS VARCHAR) IN ('nan', '-nan')) THEN 'Downtown'
     ELSE 'Metro' END"""

IN_2021 = "sale_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'"

TRAINING_ROWS = VALID_SALES + ",\n" + CURRENT_HOUSES + """,
training_rows AS (
  SELECT s.sale_id, h.med_inc, h.ave_rooms, h.ave_bedrms, h.population, h.ave_occup,
         CAST(month(s.sale_date) AS BIGINT) AS month,
         CAST(dayofyear(s.sale_date) AS BIGINT) AS day_of_year, s.price
  FROM valid_sales s LEFT JOIN current_houses h USING (house_id)
  WHERE s.sale_date BETWEEN DATE '2021-01-06' AND DATE '2021-06-30'
)"""
